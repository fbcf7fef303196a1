WITH fields(field, blank) AS (
    VALUES ('operating_system_release', ''), ('cpu_speed', ''), ('cpu_threads', '0'), ('siblings', '0'),
           ('hyper_threading', ''), ('device_model', ''), ('device_manufacturer', ''),
           ('lscpu_total_threads', '0'), ('lscpu_cores_per_socket', '0'),
           ('lscpu_threads_per_core', '0'), ('lscpu_hypervisor', '')
), compared AS (
    SELECT to_json(e) AS exported, to_json(r) AS reported,
           e.lscpu_total_threads IS NULL AND e.total_number_of_cores <> 0 AS has_fallback
    FROM virtual_devices e JOIN vm_inventory r USING (record_no)
)
SELECT field,
       CASE WHEN coalesce(reported ->> field, blank) = blank THEN 'nowhere'
            WHEN (exported ->> field) <> blank THEN 'column'
            WHEN field = 'lscpu_total_threads' AND has_fallback THEN 'other_size'
            ELSE 'blob' END AS source,
       count(*) AS records
FROM compared CROSS JOIN fields
GROUP BY ALL
