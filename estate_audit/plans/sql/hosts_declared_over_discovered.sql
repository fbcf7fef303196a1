WITH occupied AS (
    SELECT physical_device, count(DISTINCT device_name) AS number_of_vms,
           max(oracle_core_factor) AS oracle_core_factor
    FROM mixed_placements
    GROUP BY ALL
), cells AS (
    SELECT physical_device AS host, option_key, max(priority) AS priority
    FROM mixed_placements JOIN database_cells USING (device_name)
    GROUP BY ALL
)
SELECT cluster_name, physical_device, number_of_vms, operating_system_type, esx_version,
       manufacturer, model, cpu_model, total_number_of_processors, cores_per_cpu,
       total_number_of_cores, oracle_core_factor,
       if(cluster_name IS NULL, 'discovered', 'declared') AS data_source,
       (SELECT coalesce(string_agg(option_key || '=' || symbol_of(priority), ';' ORDER BY option_key), '')
        FROM cells WHERE host = physical_device) AS options
FROM occupied LEFT JOIN declared_specs USING (physical_device)
