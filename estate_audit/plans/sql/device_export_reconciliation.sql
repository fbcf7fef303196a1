WITH sizes AS (
    SELECT device_name, v.record_no AS vm_no, d.record_no AS device_no,
           coalesce(v.number_of_virtual_processors, v.total_number_of_processors) AS vm_processors,
           d.total_number_of_processors AS device_processors,
           coalesce(v.number_of_virtual_threads, v.total_number_of_threads) AS vm_threads,
           d.total_number_of_threads AS device_threads
    FROM (SELECT DISTINCT ON (device_name) * FROM virtual_devices ORDER BY record_no) v
    FULL JOIN (SELECT DISTINCT ON (device_name) * FROM all_devices ORDER BY record_no) d USING (device_name)
)
SELECT device_name,
       CASE WHEN device_no IS NULL THEN 'only_vm_export'
            WHEN vm_no IS NULL THEN 'only_all_devices'
            WHEN vm_processors <> device_processors OR vm_threads <> device_threads THEN 'size_differs'
            END AS status,
       vm_processors, device_processors, vm_threads, device_threads
FROM sizes
WHERE device_name IS NOT NULL AND status IS NOT NULL
