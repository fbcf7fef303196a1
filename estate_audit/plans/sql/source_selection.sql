WITH uploads AS (
    SELECT upload_id, list(file_name) AS sent, list(if(status = 'ok', file_name, '')) AS usable
    FROM export_file_validation
    WHERE is_current
    GROUP BY ALL
)
SELECT upload_id,
       CASE WHEN 'virtual_devices.json' IN sent THEN 'virtual_devices'
            WHEN 'all_devices.json' IN sent THEN 'all_devices' ELSE 'none' END AS vm_source,
       CASE WHEN 'physical_hosts.json' IN usable THEN 'physical_hosts'
            WHEN 'host_declarations.csv' IN sent THEN 'host_declarations' ELSE 'none' END AS host_source,
       if('virtualization_clusters.json' IN usable, 'virtualization_clusters', 'none') AS cluster_source,
       list_has_all(usable, ['usage_evidence.json', 'installed_databases.json', vm_source || '.json'])
           AND (host_source <> 'host_declarations' OR 'host_declarations.csv' IN usable) AS runnable
FROM uploads
