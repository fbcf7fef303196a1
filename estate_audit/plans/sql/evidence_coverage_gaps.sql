WITH sides AS (
    SELECT device_key, db_key, 'not_installed' AS gap, count(DISTINCT record_no) AS records,
           count(DISTINCT option_key) FILTER (priority = 4) AS used_options
    FROM keyed_evidence
    GROUP BY ALL
    UNION ALL
    SELECT fold(device_name), fold(database_name), 'no_evidence', count(DISTINCT record_no), 0
    FROM installed_databases
    GROUP BY ALL
)
SELECT * FROM sides QUALIFY count(*) OVER (PARTITION BY device_key, db_key) = 1
