-- Every evidence row with its folded names and the priority of its result.
SELECT *,
       fold(device_name) AS device_key,
       fold(database_name) AS db_key,
       nullif(fold(option_name), '') AS option_key,
       coalesce(list_position(['verify', 'cloned', 'historical', 'used'], lower(result)), 0) AS priority
FROM usage_evidence
