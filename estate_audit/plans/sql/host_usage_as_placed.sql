SELECT physical_device, option_key, arg_max(symbol_of(priority), priority) AS symbol,
       count(DISTINCT record_no) AS records,
       min(utc(collected_at)) AS first_seen, max(utc(collected_at)) AS last_seen
FROM keyed_evidence JOIN vm_placement_history ON fold(virtual_device) = device_key
WHERE priority > 0 AND option_key IS NOT NULL
  AND valid_from <= utc(collected_at) AND (valid_to IS NULL OR valid_to > utc(collected_at))
GROUP BY ALL
