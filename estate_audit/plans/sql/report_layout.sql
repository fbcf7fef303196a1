WITH leading_columns(report, names) AS (
    VALUES
    ('evidence', ['device_name', 'database_name', 'db_version', 'option_name', 'feature_name',
        'file_name', 'result', 'note', 'dbid', 'name', 'version', 'detected_usages', 'total_samples',
        'currently_used', 'first_usage_date', 'last_usage_date', 'feature_info', 'last_sample_date',
        'last_sample_period', 'sample_interval', 'description', 'host_name', 'instance_name',
        'evidence']),
    ('databases', ['device_name', 'dbid', 'database_name', 'product_edition', 'product_version',
        'full_version', 'instance_status', 'goldengate_enabled', 'source', 'rac_hosts',
        'rac_instances', 'rac_members_count']),
    ('vms', ['physical_device', 'virtual_device', 'virtualization_type', 'model', 'capped',
        'device_model', 'device_manufacturer', 'lscpu_hypervisor', 'hyper_threading',
        'operating_system_type', 'operating_system_release', 'cpu_model', 'cpu_speed',
        'lscpu_cores_per_socket', 'lscpu_threads_per_core', 'lscpu_total_threads',
        'number_of_virtual_processors', 'oracle_core_factor']),
    ('hosts', ['cluster_name', 'physical_device', 'number_of_vms', 'operating_system_type',
        'esx_version', 'manufacturer', 'model', 'cpu_model', 'total_number_of_processors',
        'cores_per_cpu', 'total_number_of_cores', 'oracle_core_factor']),
    ('clusters', ['visdk_server', 'cluster_name', 'instance_uuid', 'number_of_hosts',
        'admission_control_enabled', 'num_vmotions', 'ha_enabled', 'drs_enabled', 'overall_status',
        'total_number_of_processors', 'total_number_of_cores'])
), fixed AS (
    SELECT report, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
    FROM leading_columns
    UNION ALL SELECT 'hosts', 'data_source', NULL
), all_columns AS (
    SELECT *, false AS is_option FROM fixed
    UNION ALL
    SELECT report,
           if(option_key IN (SELECT column_name FROM fixed WHERE report <> 'evidence'),
              (SELECT arg_min(repeat('option:', n) || o.option_key, n) FROM range(1, 100) AS times(n)
               WHERE repeat('option:', n) || o.option_key NOT IN (SELECT option_key FROM option_catalog)),
              option_key),
           NULL, true
    FROM leading_columns CROSS JOIN option_catalog o
    WHERE report <> 'evidence'
)
SELECT report,
       (row_number() OVER (PARTITION BY report ORDER BY place NULLS LAST, column_name))::INTEGER AS position,
       column_name, is_option
FROM all_columns
