WITH seen AS (
    SELECT DISTINCT record_no, device_key, db_key, utc(collected_at) AS seen_at
    FROM keyed_evidence
    WHERE collected_at IS NOT NULL AND device_key <> ''
), paused AS (
    SELECT *, seen_at > lag(seen_at) OVER (PARTITION BY device_key ORDER BY seen_at) + INTERVAL 30 MINUTE AS gap
    FROM seen
), numbered AS (
    SELECT *, count(*) FILTER (gap) OVER (PARTITION BY device_key ORDER BY seen_at) AS visit FROM paused
)
SELECT device_key, min(seen_at) AS started_at, max(seen_at) AS ended_at, count(*) AS records,
       count(DISTINCT db_key) AS database_count
FROM numbered
GROUP BY device_key, visit
