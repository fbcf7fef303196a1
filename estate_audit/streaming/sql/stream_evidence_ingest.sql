SELECT * REPLACE (detected_usages::BIGINT AS detected_usages, total_samples::BIGINT AS total_samples)
FROM (
    SELECT DISTINCT record_no, utc(collected_at) AS collected_at,
           nullif(COLUMNS(* EXCLUDE (record_no, collected_at))::VARCHAR, 'nan')
    FROM usage_evidence
)
