WITH chosen AS (
    SELECT upload_id, export_name, position, host_source,
           record ->> 'device_name' AS device_name, record ->> 'database_name' AS database_name,
           record ->> 'option_name' AS option_name, record ->> 'result' AS result,
           record ->> 'physical_host' AS physical_host, record ->> 'cluster_name' AS cluster_name
    FROM json_records JOIN source_selection USING (upload_id)
    WHERE runnable AND is_current
      AND export_name IN ('usage_evidence', 'installed_databases', vm_source, host_source, cluster_source)
), declared AS (
    SELECT upload_id, virtual_device AS device_name, physical_device
    FROM declaration_files_ingest JOIN source_selection USING (upload_id)
    WHERE host_source = 'host_declarations' AND virtual_device <> '' AND physical_device <> ''
), on_databases AS (
    SELECT d.upload_id, d.device_name, d.database_name, fold(e.option_name) AS option_key,
           list_position(['verify', 'cloned', 'historical', 'used'], lower(e.result)) AS priority
    FROM chosen d
    JOIN chosen e
      ON e.upload_id = d.upload_id
     AND fold(e.device_name) IS NOT DISTINCT FROM fold(d.device_name)
     AND fold(e.database_name) IS NOT DISTINCT FROM fold(d.database_name)
    WHERE d.export_name = 'installed_databases' AND e.export_name = 'usage_evidence'
), on_vms AS (
    SELECT d.*, v.physical_host, v.host_source
    FROM on_databases d JOIN chosen v USING (upload_id, device_name)
    WHERE v.export_name IN ('virtual_devices', 'all_devices')
), on_hosts AS (
    SELECT upload_id, coalesce(physical_device, physical_host) AS host, option_key, priority
    FROM on_vms LEFT JOIN declared USING (upload_id, device_name)
    WHERE host_source <> 'none' AND host <> ''
), members AS (
    SELECT upload_id, device_name AS host, first(cluster_name ORDER BY position) AS cluster
    FROM chosen
    WHERE export_name = 'physical_hosts'
    GROUP BY ALL
    UNION SELECT upload_id, physical_device, 'DECLARED' FROM declared
), cells AS (
    SELECT upload_id, 'database' AS level, device_name AS entity, database_name, option_key, priority
    FROM on_databases
    UNION ALL SELECT upload_id, 'vm', device_name, NULL, option_key, priority FROM on_vms
    UNION ALL SELECT upload_id, 'host', host, NULL, option_key, priority FROM on_hosts
    UNION ALL SELECT upload_id, 'cluster', cluster, NULL, option_key, priority
    FROM on_hosts JOIN members USING (upload_id, host) JOIN chosen c USING (upload_id)
    WHERE c.export_name = 'virtualization_clusters' AND c.device_name = cluster AND cluster <> ''
)
SELECT upload_id, level, entity, database_name, option_key,
       arg_max(symbol_of(priority), priority) AS symbol
FROM cells
WHERE option_key <> '' AND priority > 0
GROUP BY ALL
