-- The strongest result of each option on each installed database.
SELECT d.device_name, d.database_name, e.option_key, max(e.priority) AS priority
FROM keyed_databases d
JOIN keyed_evidence e
  ON e.device_key IS NOT DISTINCT FROM d.device_key AND e.db_key IS NOT DISTINCT FROM d.db_key
WHERE e.option_key IS NOT NULL AND e.priority > 0
GROUP BY ALL
