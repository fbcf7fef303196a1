SELECT cluster_name, option_key, symbol_of(priority) AS symbol, h.physical_device,
       d.device_name AS virtual_device, d.database_name, e.record_no, feature_name, file_name
FROM host_clusters h
JOIN discovered_placements p ON p.physical_device = h.physical_device
JOIN keyed_databases d ON d.device_name = p.device_name
JOIN keyed_evidence e
  ON e.device_key IS NOT DISTINCT FROM d.device_key AND e.db_key IS NOT DISTINCT FROM d.db_key
WHERE option_key IS NOT NULL AND priority > 0
QUALIFY row_number() OVER (
    PARTITION BY cluster_name, option_key
    ORDER BY priority DESC, e.record_no, h.physical_device, d.device_name, d.database_name NULLS FIRST
) = 1
