-- Each device with databases, and the strongest symbol of each option over them.
SELECT d.device_name,
       coalesce(string_agg(option_key || '=' || symbol_of(priority), ';' ORDER BY option_key), '') AS options
FROM (SELECT DISTINCT device_name FROM installed_databases) d
LEFT JOIN (
    SELECT device_name, option_key, max(priority) AS priority FROM database_cells GROUP BY ALL
) c ON c.device_name = d.device_name
GROUP BY d.device_name
