WITH on_vms AS (
    SELECT * FROM database_cells WHERE device_name IN (SELECT device_name FROM all_devices)
), on_hosts AS (
    SELECT * FROM on_vms JOIN valid_declarations ON virtual_device = device_name
), cells AS (
    SELECT 'database' AS level, device_name AS entity, database_name, option_key, priority
    FROM database_cells
    UNION ALL SELECT 'vm', device_name, NULL, option_key, priority FROM on_vms
    UNION ALL SELECT 'host', physical_device, NULL, option_key, priority FROM on_hosts
    UNION ALL SELECT 'cluster', 'DECLARED', NULL, option_key, priority FROM on_hosts
    WHERE 'DECLARED' IN (SELECT device_name FROM virtualization_clusters)
)
SELECT level, entity, database_name, option_key, arg_max(symbol_of(priority), priority) AS symbol
FROM cells
GROUP BY ALL
