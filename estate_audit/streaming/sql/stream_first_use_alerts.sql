SELECT device_key, db_key, option_key, utc(collected_at) AS first_used_at, record_no, feature_name
FROM keyed_evidence
WHERE priority = 4 AND option_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY device_key, db_key, option_key ORDER BY collected_at NULLS LAST, record_no
) = 1
