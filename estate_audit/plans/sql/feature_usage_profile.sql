SELECT option_key, feature AS feature_name, count(*) AS database_count, sum(most)::BIGINT AS usages,
       min(earliest) AS first_used, max(latest) AS last_used
FROM (
    SELECT option_key, nullif(feature_name, 'nan') AS feature, device_key, db_key,
           coalesce(max(detected_usages), 0) AS most,
           min(real_date(first_usage_date)) AS earliest, max(real_date(last_usage_date)) AS latest
    FROM keyed_evidence
    WHERE priority = 4 AND option_key IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
