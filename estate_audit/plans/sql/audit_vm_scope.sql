WITH covered AS (
    SELECT device_name, physical_host AS physical_device FROM virtual_devices
    WHERE device_name IN (SELECT virtual_device FROM host_declarations)
), entities AS (
    SELECT 'vm' AS level, device_name AS entity, count(*) AS report_rows FROM covered GROUP BY ALL
    UNION SELECT 'host', physical_device, 1 FROM covered WHERE physical_device <> ''
    UNION SELECT 'cluster', cluster_name, 1 FROM cluster_report
), cells AS (
    SELECT level, entity, option_key, max(priority) AS priority
    FROM (
        SELECT unnest(['vm', 'host', 'cluster']) AS level,
               unnest([device_name, physical_device, cluster_name]) AS entity, option_key, priority
        FROM covered JOIN database_cells USING (device_name) LEFT JOIN host_clusters USING (physical_device)
    )
    GROUP BY ALL
)
SELECT level, entity, NULL::VARCHAR AS database_name, report_rows,
       coalesce(string_agg(option_key || '=' || symbol_of(priority), ';' ORDER BY option_key), '') AS options
FROM entities LEFT JOIN cells USING (level, entity)
GROUP BY level, entity, report_rows
UNION ALL
SELECT 'database', device_name, database_name, 1, options FROM database_details
