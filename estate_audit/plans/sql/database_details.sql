SELECT d.device_name, i.dbid, d.database_name, product_edition, product_version, full_version,
       instance_status, goldengate_enabled, source, rac_hosts, rac_instances, rac_members_count,
       coalesce(c.options, '') AS options
FROM keyed_databases d
LEFT JOIN (SELECT * FROM database_ids WHERE chosen) i
  ON i.device_key IS NOT DISTINCT FROM d.device_key AND i.db_key IS NOT DISTINCT FROM d.db_key
LEFT JOIN (
    SELECT device_name, database_name,
           string_agg(option_key || '=' || symbol_of(priority), ';' ORDER BY option_key) AS options
    FROM database_cells
    GROUP BY ALL
) c ON c.device_name IS NOT DISTINCT FROM d.device_name
   AND c.database_name IS NOT DISTINCT FROM d.database_name
