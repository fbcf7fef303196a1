WITH sizes AS (
    SELECT cluster_name, c.cluster_name IS NOT NULL AS exported,
           c.number_of_hosts AS claimed_hosts, count(h.physical_device) AS found_hosts,
           c.total_number_of_cores AS claimed_cores,
           sum(coalesce(h.total_number_of_cores, 0))::BIGINT AS found_cores
    FROM cluster_specs c FULL JOIN host_specs h USING (cluster_name)
    GROUP BY ALL
)
SELECT * EXCLUDE (exported),
       CASE WHEN NOT exported THEN 'unexported'
            WHEN found_hosts = 0 THEN 'no_hosts'
            WHEN claimed_hosts + claimed_cores IS NULL THEN 'unknown'
            WHEN claimed_hosts = found_hosts AND claimed_cores = found_cores THEN 'match'
            ELSE 'mismatch' END AS status
FROM sizes
WHERE cluster_name <> ''
