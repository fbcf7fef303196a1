-- The rows of database VMs, on their declared hosts or else on the host that they name.
SELECT device_name, coalesce(physical_device, physical_host) AS physical_device, oracle_core_factor
FROM virtual_devices LEFT JOIN valid_declarations ON virtual_device = device_name
WHERE device_name IN (SELECT device_name FROM installed_databases)
  AND coalesce(physical_device, physical_host) <> ''
