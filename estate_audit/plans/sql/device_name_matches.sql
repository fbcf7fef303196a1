-- DuckDB counts edits in bytes, so each character outside ASCII is first given a byte of its own.
WITH names AS (
    SELECT DISTINCT true AS is_vm, device_name FROM virtual_devices
    UNION ALL
    SELECT false, device_name
    FROM (SELECT device_name FROM installed_databases EXCEPT SELECT device_name FROM virtual_devices)
), wide AS (
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS letters
    FROM (SELECT unnest(regexp_extract_all(lower(device_name), '[^\x00-\x7f]')) AS letter FROM names)
), short AS (
    SELECT is_vm, device_name,
           translate(split_part(fold(device_name), '.', 1), letters, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS form
    FROM names, wide
    WHERE device_name IS NOT NULL
), near AS (
    SELECT d.device_name, v.device_name AS vm, levenshtein(d.form, v.form) AS edits
    FROM short d, short v
    WHERE NOT d.is_vm AND v.is_vm AND d.form <> '' AND v.form <> '' AND edits <= 1
    QUALIFY edits = min(edits) OVER (PARTITION BY d.device_name)
)
SELECT device_name, min(vm) AS virtual_device, min(edits)::INTEGER AS distance, count(vm) AS candidates
FROM short LEFT JOIN near USING (device_name)
WHERE NOT is_vm
GROUP BY ALL
