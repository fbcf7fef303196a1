WITH RECURSIVE claims AS (
    SELECT DISTINCT device_key, db_key, dbid
    FROM keyed_evidence
    WHERE device_key IS NOT NULL AND db_key IS NOT NULL AND dbid NOT IN ('', 'nan', '0')
), reached AS (
    SELECT * FROM claims
    UNION
    SELECT r.device_key, r.db_key, b.dbid
    FROM reached r
    JOIN claims a ON a.dbid = r.dbid
    JOIN claims b ON b.device_key = a.device_key AND b.db_key = a.db_key
)
SELECT *, count(*) OVER (PARTITION BY family_dbid) AS family_size
FROM (SELECT device_key, db_key, min(dbid) AS family_dbid FROM reached GROUP BY ALL)
