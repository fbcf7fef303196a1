SELECT d.device_key, d.db_key, o.option_key, coalesce(b.symbol, '') AS symbol
FROM (SELECT DISTINCT device_key, db_key FROM best_evidence) d
CROSS JOIN option_catalog o
LEFT JOIN best_evidence b
  ON b.device_key IS NOT DISTINCT FROM d.device_key
 AND b.db_key IS NOT DISTINCT FROM d.db_key
 AND b.option_key = o.option_key
