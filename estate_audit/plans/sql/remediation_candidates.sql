WITH sole_users AS (
    SELECT *
    FROM database_cells
    JOIN (SELECT DISTINCT device_name, physical_device FROM discovered_placements) USING (device_name)
    WHERE priority = 4
    QUALIFY count(*) OVER (PARTITION BY physical_device, option_key) = 1
), freed AS (
    SELECT option_key, device_name, database_name, count(*) AS hosts_freed,
           sum(coalesce(total_number_of_cores, 0))::BIGINT AS cores_freed
    FROM sole_users LEFT JOIN host_specs USING (physical_device)
    GROUP BY ALL
)
SELECT option_key,
       (row_number() OVER (
           PARTITION BY option_key ORDER BY cores_freed DESC, device_name, database_name NULLS FIRST
       ))::INTEGER AS rank,
       device_name, database_name, hosts_freed, cores_freed
FROM freed
QUALIFY rank <= 20
