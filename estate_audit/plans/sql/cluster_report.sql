WITH cells AS (
    SELECT cluster_name, option_key, max(priority) AS priority
    FROM host_cells JOIN host_clusters USING (physical_device)
    GROUP BY ALL
)
SELECT visdk_server, cluster_name, instance_uuid, number_of_hosts, admission_control_enabled,
       num_vmotions, ha_enabled, drs_enabled, overall_status, total_number_of_processors,
       total_number_of_cores,
       (SELECT coalesce(string_agg(option_key || '=' || symbol_of(priority), ';' ORDER BY option_key), '')
        FROM cells WHERE cells.cluster_name = s.cluster_name) AS options
FROM cluster_specs s
