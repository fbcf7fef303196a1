WITH expected AS (
    SELECT 'usage_evidence' AS export_name, column_name AS field FROM (DESCRIBE usage_evidence)
    UNION ALL SELECT 'installed_databases', column_name FROM (DESCRIBE installed_databases)
    UNION ALL SELECT 'virtual_devices', column_name FROM (DESCRIBE virtual_devices)
    UNION ALL SELECT 'all_devices', column_name FROM (DESCRIBE all_devices)
    UNION ALL SELECT 'physical_hosts', column_name FROM (DESCRIBE physical_hosts)
    UNION ALL SELECT 'virtualization_clusters', column_name FROM (DESCRIBE virtualization_clusters)
), wanted AS (
    SELECT DISTINCT file_id, field, true AS is_expected
    FROM json_records JOIN expected USING (export_name)
    WHERE field NOT IN ('record_no', 'collected_at')
), found AS (
    SELECT file_id, field, count(DISTINCT position) AS holders
    FROM (SELECT file_id, position, unnest(json_keys(record)) AS field FROM json_records)
    GROUP BY ALL
)
SELECT file_id, upload_id, file_name, field, if(is_expected, 'missing', 'extra') AS drift,
       holders IS NULL AND field IN ('device_name', 'database_name', 'option_name', 'result') AS required,
       coalesce(holders, 0) AS records
FROM (SELECT * FROM wanted FULL JOIN found USING (file_id, field))
JOIN export_files USING (file_id)
WHERE is_expected IS NULL OR holders IS NULL
