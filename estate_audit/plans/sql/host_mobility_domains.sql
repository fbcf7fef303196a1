WITH RECURSIVE ties AS (
    SELECT physical_device AS host, 'cluster' AS kind, cluster_name AS name
    FROM host_specs
    WHERE cluster_name NOT IN ('', 'DECLARED')
    UNION
    SELECT physical_host, 'vm', device_name FROM virtual_devices WHERE device_name <> '' AND physical_host <> ''
), reached AS (
    SELECT physical_device, physical_device AS other
    FROM (SELECT physical_device FROM host_specs UNION SELECT physical_host FROM virtual_devices)
    WHERE physical_device <> ''
    UNION
    SELECT r.physical_device, b.host
    FROM reached r JOIN ties a ON a.host = r.other JOIN ties b USING (kind, name)
)
SELECT physical_device, domain_name, count(*) OVER members AS domain_hosts,
       (sum(coalesce(total_number_of_cores, 0)) OVER members)::BIGINT AS domain_cores
FROM (SELECT physical_device, min(other) AS domain_name FROM reached GROUP BY ALL)
LEFT JOIN host_specs USING (physical_device)
WINDOW members AS (PARTITION BY domain_name)
