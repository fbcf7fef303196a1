-- The rows of database VMs that name a host.
SELECT device_name, physical_host AS physical_device, oracle_core_factor
FROM virtual_devices
WHERE physical_host <> '' AND device_name IN (SELECT device_name FROM installed_databases)
