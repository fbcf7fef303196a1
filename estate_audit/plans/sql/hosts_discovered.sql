SELECT cluster_name, physical_device, number_of_vms, operating_system_type, esx_version,
       manufacturer, model, cpu_model, total_number_of_processors, cores_per_cpu,
       total_number_of_cores, coalesce(oracle_core_factor, vm_factor) AS oracle_core_factor,
       if(cluster_name = 'DECLARED', 'declared', 'discovered') AS data_source,
       coalesce(listed, '') AS options
FROM (SELECT physical_device, max(oracle_core_factor) AS vm_factor FROM discovered_placements GROUP BY ALL)
LEFT JOIN host_specs USING (physical_device)
LEFT JOIN (
    SELECT physical_device,
           string_agg(option_key || '=' || symbol_of(priority), ';' ORDER BY option_key) AS listed
    FROM host_cells
    GROUP BY ALL
) USING (physical_device)
