WITH records AS (
    SELECT 'physical_hosts' AS source, device_name AS physical_device, * FROM physical_hosts
    UNION ALL BY NAME
    SELECT 'host_declarations' AS source, * FROM host_declarations
), claims AS (
    SELECT source, physical_device, record_no,
           unnest(['manufacturer', 'model', 'cpu_model', 'total_number_of_processors',
                   'cores_per_cpu', 'total_number_of_cores', 'cluster_name']) AS attribute,
           unnest([manufacturer, model, cpu_model, total_number_of_processors::VARCHAR,
                   cores_per_cpu::VARCHAR, total_number_of_cores::VARCHAR, cluster_name]) AS claim
    FROM records
    WHERE physical_device <> ''
)
SELECT source, physical_device, attribute, count(DISTINCT claim) AS distinct_values,
       first(claim ORDER BY record_no) AS kept_value
FROM claims
GROUP BY ALL
HAVING count(DISTINCT claim) >= 2
