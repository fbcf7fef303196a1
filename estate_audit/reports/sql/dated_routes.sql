-- Every way from an evidence row to a cell, and the time by which all its rows had been collected.
WITH on_databases AS (
    SELECT d.device_name, d.database_name, option_key, priority,
           min(greatest(coalesce(utc(e.collected_at), 'infinity'),
                        coalesce(utc(d.collected_at), 'infinity'))) AS complete_at
    FROM installed_databases d
    JOIN keyed_evidence e
      ON e.device_key IS NOT DISTINCT FROM fold(d.device_name)
     AND e.db_key IS NOT DISTINCT FROM fold(d.database_name)
    WHERE option_key IS NOT NULL AND priority > 0
    GROUP BY ALL
), on_vms AS (
    SELECT device_name, physical_host, option_key, priority,
           greatest(complete_at, coalesce(utc(collected_at), 'infinity')) AS complete_at
    FROM on_databases JOIN virtual_devices USING (device_name)
)
SELECT 'database' AS level, device_name AS entity, database_name, option_key, priority, complete_at
FROM on_databases
UNION ALL
SELECT 'vm', device_name, NULL, option_key, priority, complete_at FROM on_vms
UNION ALL
SELECT 'host', physical_host, NULL, option_key, priority, complete_at FROM on_vms WHERE physical_host <> ''
UNION ALL
SELECT 'cluster', cluster_name, NULL, option_key, priority, complete_at
FROM on_vms JOIN host_clusters ON physical_device = physical_host
