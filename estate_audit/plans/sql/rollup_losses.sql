SELECT b.device_key, b.db_key, option_key, symbol,
       CASE WHEN bool_or(v.physical_host <> '') THEN 'host'
            WHEN count(v.record_no) > 0 THEN 'vm'
            WHEN count(d.record_no) > 0 THEN 'database'
            ELSE 'evidence' END AS last_level
FROM best_evidence b
LEFT JOIN keyed_databases d
  ON d.device_key IS NOT DISTINCT FROM b.device_key AND d.db_key IS NOT DISTINCT FROM b.db_key
LEFT JOIN virtual_devices v ON v.device_name = d.device_name
LEFT JOIN host_clusters h ON h.physical_device = v.physical_host
WHERE symbol <> ''
GROUP BY b.device_key, b.db_key, option_key, symbol
HAVING count(h.cluster_name) = 0
