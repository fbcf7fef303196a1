-- The first record of each exactly named database, with its folded names.
SELECT *, fold(device_name) AS device_key, fold(database_name) AS db_key
FROM installed_databases
QUALIFY record_no = min(record_no) OVER (PARTITION BY device_name, database_name)
