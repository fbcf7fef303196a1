SELECT option_key, level,
       count(*) FILTER (symbol = '+') AS used, count(*) FILTER (symbol = '~') AS historical,
       count(*) FILTER (symbol = '#') AS cloned, count(*) FILTER (symbol = '^') AS verify
FROM (SELECT option_key, unnest(['database', 'vm', 'host', 'cluster']) AS level FROM option_catalog)
LEFT JOIN audit_run USING (option_key, level)
GROUP BY ALL
