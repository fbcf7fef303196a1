WITH cells AS (
    SELECT 'database' AS level, device_name AS entity, database_name, option_key, priority
    FROM database_cells
    UNION ALL
    SELECT 'vm', device_name, NULL, option_key, priority
    FROM database_cells JOIN virtual_devices USING (device_name)
    UNION ALL
    SELECT 'host', physical_device, NULL, option_key, priority FROM host_cells
    UNION ALL
    SELECT 'cluster', cluster_name, NULL, option_key, priority
    FROM host_cells JOIN host_clusters USING (physical_device)
)
SELECT level, entity, database_name, option_key, arg_max(symbol_of(priority), priority) AS symbol
FROM cells
GROUP BY ALL
