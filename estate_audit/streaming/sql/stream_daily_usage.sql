SELECT utc(collected_at)::DATE AS day, option_key, count(DISTINCT record_no) AS records,
       count(DISTINCT record_no) FILTER (priority = 4) AS used,
       count(DISTINCT record_no) FILTER (priority = 3) AS historical,
       count(DISTINCT record_no) FILTER (priority = 2) AS cloned,
       count(DISTINCT record_no) FILTER (priority = 1) AS verify
FROM keyed_evidence
WHERE collected_at IS NOT NULL AND option_key IS NOT NULL
GROUP BY ALL
