SELECT option_key, symbol_of(priority) AS symbol, count(*) AS hosts,
       sum(coalesce(total_number_of_processors, 0))::BIGINT AS processors,
       sum(coalesce(total_number_of_cores, 0))::BIGINT AS cores,
       sum(coalesce(total_number_of_cores * oracle_core_factor, 0)) AS weighted_cores,
       count(*) FILTER (total_number_of_cores IS NULL OR oracle_core_factor IS NULL) AS unsized_hosts
FROM host_cells JOIN hosts_discovered USING (physical_device)
GROUP BY ALL
