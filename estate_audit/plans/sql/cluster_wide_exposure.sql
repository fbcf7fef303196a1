WITH members AS (
    SELECT cluster_name, physical_device, coalesce(total_number_of_cores, 0) AS cores,
           count(*) OVER (PARTITION BY cluster_name) AS all_hosts,
           (sum(cores) OVER (PARTITION BY cluster_name))::BIGINT AS all_cores
    FROM host_specs
    WHERE cluster_name <> ''
)
SELECT cluster_name, option_key, count(*) AS using_hosts, sum(cores)::BIGINT AS using_cores,
       all_hosts, all_cores
FROM members JOIN host_cells USING (physical_device)
WHERE priority = 4
GROUP BY ALL
