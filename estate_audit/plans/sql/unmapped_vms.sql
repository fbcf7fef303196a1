WITH unmapped AS (
    SELECT 'discovered' AS placement, device_name
    FROM (SELECT device_name FROM virtual_devices EXCEPT SELECT device_name FROM discovered_placements)
    UNION ALL
    SELECT 'declared', device_name
    FROM (SELECT device_name FROM all_devices EXCEPT SELECT virtual_device FROM valid_declarations)
)
SELECT placement, device_name AS virtual_device, count(*) AS database_count, options
FROM unmapped JOIN keyed_databases USING (device_name) JOIN device_options USING (device_name)
GROUP BY ALL
