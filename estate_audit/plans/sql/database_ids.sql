SELECT *, count(*) OVER db AS ids,
       row_number() OVER (db ORDER BY dbid = '0', first_record_no) = 1 AS chosen
FROM (
    SELECT device_key, db_key, dbid,
           min(record_no) AS first_record_no, count(DISTINCT record_no) AS records
    FROM keyed_evidence
    WHERE dbid NOT IN ('', 'nan')
    GROUP BY ALL
)
WINDOW db AS (PARTITION BY device_key, db_key)
