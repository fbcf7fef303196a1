SELECT CASE grouping(manufacturer, cpu_model) WHEN 0 THEN 'cpu_model' WHEN 1 THEN 'manufacturer'
            ELSE 'total' END AS grain,
       manufacturer, cpu_model, count(*) AS hosts,
       coalesce(sum(total_number_of_processors), 0)::BIGINT AS processors,
       coalesce(sum(total_number_of_cores), 0)::BIGINT AS cores,
       count(*) FILTER (total_number_of_cores IS NULL) AS unsized_hosts
FROM hosts_discovered
GROUP BY ROLLUP (manufacturer, cpu_model)
