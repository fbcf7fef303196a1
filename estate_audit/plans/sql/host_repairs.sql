SELECT *
FROM (
    SELECT physical_device,
           unnest(['total_number_of_processors', 'total_number_of_cores', 'total_number_of_threads',
                   'cores_per_cpu', 'esx_version', 'manufacturer']) AS attribute,
           unnest([e.total_number_of_processors::VARCHAR, e.total_number_of_cores::VARCHAR,
                   e.total_number_of_threads::VARCHAR, e.cores_per_cpu::VARCHAR,
                   e.esx_version, e.manufacturer]) AS exported_value,
           unnest([r.total_number_of_processors::VARCHAR, r.total_number_of_cores::VARCHAR,
                   r.total_number_of_threads::VARCHAR, r.cores_per_cpu::VARCHAR,
                   r.esx_version, r.manufacturer]) AS repaired_value
    FROM (SELECT DISTINCT ON (device_name) * FROM physical_hosts ORDER BY record_no) e
    JOIN host_specs r ON r.physical_device = e.device_name
)
WHERE exported_value IS DISTINCT FROM repaired_value
