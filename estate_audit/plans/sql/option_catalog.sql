SELECT option_key, first(option_name ORDER BY n DESC, option_name) AS display_name,
       count(*) AS spellings, sum(n)::BIGINT AS records
FROM (SELECT option_key, option_name, count(DISTINCT record_no) AS n FROM keyed_evidence GROUP BY ALL)
WHERE option_key IS NOT NULL
GROUP BY ALL
