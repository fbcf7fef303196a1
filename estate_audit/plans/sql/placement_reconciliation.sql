WITH declared AS (
    SELECT virtual_device, list(DISTINCT physical_device ORDER BY physical_device) AS stated
    FROM valid_declarations
    GROUP BY ALL
), discovered AS (
    SELECT device_name AS virtual_device, list(DISTINCT physical_host ORDER BY physical_host) AS seen
    FROM virtual_devices
    WHERE device_name <> '' AND physical_host <> ''
    GROUP BY ALL
)
SELECT virtual_device,
       CASE WHEN stated IS NULL THEN 'undeclared'
            WHEN seen IS NULL THEN 'undiscovered'
            WHEN stated = seen THEN 'agree'
            WHEN list_has_any(stated, seen) THEN 'overlap'
            ELSE 'conflict' END AS status,
       coalesce(array_to_string(stated, ','), '') AS declared_hosts,
       coalesce(array_to_string(seen, ','), '') AS discovered_hosts
FROM declared FULL JOIN discovered USING (virtual_device)
