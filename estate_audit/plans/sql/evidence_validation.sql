SELECT DISTINCT *
FROM (
    SELECT record_no, unnest([
        CASE WHEN coalesce(device_key, '') = '' THEN 'no_device' END,
        CASE WHEN coalesce(db_key, '') = '' THEN 'no_database' END,
        CASE WHEN option_key IS NULL THEN 'no_option' END,
        CASE WHEN priority = 0 AND result NOT IN ('', 'nan') THEN 'unknown_result' END,
        CASE WHEN least(detected_usages, total_samples) < 0 OR detected_usages > total_samples
             THEN 'bad_count' END,
        CASE WHEN len(list_filter([first_usage_date, last_usage_date, last_sample_date],
                                  lambda d: d NOT IN ('', 'nan') AND real_date(d) IS NULL)) > 0
             THEN 'bad_date' END
    ]) AS rule
    FROM keyed_evidence
)
WHERE rule IS NOT NULL
