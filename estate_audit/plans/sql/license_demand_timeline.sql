WITH days AS (
    SELECT range::DATE AS day FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY)
), verdicts AS (
    SELECT d.device_name, d.database_name, option_key, utc(e.collected_at)::DATE AS seen, max(priority) = 4 AS used
    FROM keyed_databases d
    JOIN keyed_evidence e
      ON e.device_key IS NOT DISTINCT FROM d.device_key AND e.db_key IS NOT DISTINCT FROM d.db_key
    WHERE option_key IS NOT NULL
    GROUP BY ALL
), in_use AS (
    SELECT device_name, database_name, option_key, day
    FROM verdicts JOIN days ON seen <= day GROUP BY ALL HAVING arg_max(used, seen)
), placed AS (
    SELECT virtual_device AS device_name, day, arg_max(physical_device, valid_from) AS physical_device
    FROM vm_placement_history JOIN days ON valid_from::DATE <= day GROUP BY ALL
), demand AS (
    SELECT option_key, day, count(*) AS hosts, count(total_number_of_cores * oracle_core_factor) AS sized,
           sum(total_number_of_cores * oracle_core_factor) AS cores
    FROM (SELECT DISTINCT option_key, day, physical_device FROM in_use JOIN placed USING (device_name, day))
    LEFT JOIN hosts_discovered USING (physical_device)
    GROUP BY ALL
)
SELECT option_key, day, coalesce(d.hosts, 0) AS hosts, coalesce(cores, 0) AS weighted_cores,
       coalesce(d.hosts - sized, 0) AS unsized_hosts,
       max(coalesce(cores, 0)) OVER (PARTITION BY option_key ORDER BY day) AS peak_cores
FROM (SELECT option_key, day FROM option_catalog, days) LEFT JOIN demand d USING (option_key, day)
