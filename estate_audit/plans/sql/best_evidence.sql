SELECT device_key, db_key, option_key, priority, symbol_of(priority) AS symbol,
       record_no, result, feature_name,
       count(DISTINCT record_no) OVER finding AS records
FROM keyed_evidence
WHERE option_key IS NOT NULL
WINDOW finding AS (PARTITION BY device_key, db_key, option_key)
QUALIFY row_number() OVER (finding ORDER BY priority DESC, record_no) = 1
