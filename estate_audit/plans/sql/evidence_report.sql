SELECT nullif(device_name, 'nan') AS device_name,
       nullif(database_name, 'nan') AS database_name,
       nullif(db_version, 'nan') AS db_version,
       nullif(option_name, 'nan') AS option_name,
       nullif(feature_name, 'nan') AS feature_name,
       nullif(file_name, 'nan') AS file_name,
       nullif(result, 'nan') AS result,
       nullif(note, 'nan') AS note,
       nullif(dbid, 'nan') AS dbid,
       nullif(name, 'nan') AS name,
       nullif(version, 'nan') AS version,
       detected_usages,
       total_samples,
       nullif(currently_used, 'nan') AS currently_used,
       nullif(first_usage_date, 'nan') AS first_usage_date,
       nullif(last_usage_date, 'nan') AS last_usage_date,
       nullif(feature_info, 'nan') AS feature_info,
       nullif(last_sample_date, 'nan') AS last_sample_date,
       nullif(last_sample_period, 'nan') AS last_sample_period,
       nullif(sample_interval, 'nan') AS sample_interval,
       nullif(description, 'nan') AS description,
       nullif(host_name, 'nan') AS host_name,
       nullif(instance_name, 'nan') AS instance_name,
       nullif(evidence, 'nan') AS evidence
FROM usage_evidence
