WITH texts AS (
    SELECT upload_id, position, unnest(json_transform(record, '{
        "device_name": "VARCHAR", "database_name": "VARCHAR", "db_version": "VARCHAR",
        "option_name": "VARCHAR", "feature_name": "VARCHAR", "file_name": "VARCHAR",
        "result": "VARCHAR", "note": "VARCHAR", "dbid": "VARCHAR", "name": "VARCHAR",
        "version": "VARCHAR", "detected_usages": "VARCHAR", "total_samples": "VARCHAR",
        "currently_used": "VARCHAR", "first_usage_date": "VARCHAR", "last_usage_date": "VARCHAR",
        "feature_info": "VARCHAR", "last_sample_date": "VARCHAR", "last_sample_period": "VARCHAR",
        "sample_interval": "VARCHAR", "description": "VARCHAR", "host_name": "VARCHAR",
        "instance_name": "VARCHAR", "evidence": "VARCHAR"}'))
    FROM json_records
    WHERE export_name = 'usage_evidence' AND is_current
)
SELECT * REPLACE (whole(detected_usages) AS detected_usages, whole(total_samples) AS total_samples)
FROM (SELECT upload_id, position, nullif(COLUMNS(* EXCLUDE (upload_id, position)), 'nan') FROM texts)
