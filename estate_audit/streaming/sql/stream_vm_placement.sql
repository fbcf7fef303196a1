SELECT physical_host AS physical_device, option_key,
       arg_max(symbol_of(priority), priority) AS symbol, count(DISTINCT device_name) AS vms
FROM (
    SELECT DISTINCT ON (device_name) * FROM virtual_devices
    ORDER BY collected_at DESC NULLS LAST, record_no DESC
)
JOIN database_cells USING (device_name)
WHERE physical_host <> ''
GROUP BY ALL
