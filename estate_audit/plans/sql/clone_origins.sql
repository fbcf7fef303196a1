WITH claims AS (
    SELECT device_key, db_key, dbid, bool_or(priority = 2) AS is_clone,
           count(DISTINCT option_key) FILTER (priority = 2) AS cloned_options,
           min(record_no) FILTER (priority >= 3) AS owned_since
    FROM keyed_evidence
    WHERE device_key IS NOT NULL AND db_key IS NOT NULL AND dbid NOT IN ('', 'nan', '0')
    GROUP BY ALL
)
SELECT c.device_key, c.db_key, c.dbid, c.cloned_options, count(o.owned_since) AS owners,
       arg_min(o.device_key, o.owned_since) AS origin_device_key,
       arg_min(o.db_key, o.owned_since) AS origin_db_key
FROM claims c
LEFT JOIN claims o ON o.dbid = c.dbid AND (o.device_key, o.db_key) <> (c.device_key, c.db_key)
WHERE c.is_clone
GROUP BY ALL
