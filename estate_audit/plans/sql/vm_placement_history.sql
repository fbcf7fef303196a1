WITH counted AS (
    SELECT device_name AS virtual_device, utc(collected_at) AS seen_at,
           arg_max(physical_host, record_no) AS physical_device
    FROM virtual_devices
    WHERE collected_at IS NOT NULL AND device_name <> '' AND physical_host <> ''
    GROUP BY ALL
), stays AS (
    SELECT *, row_number() OVER (PARTITION BY virtual_device ORDER BY seen_at)
            - row_number() OVER (PARTITION BY virtual_device, physical_device ORDER BY seen_at) AS stay
    FROM counted
)
SELECT virtual_device, min(seen_at) AS valid_from,
       lead(min(seen_at)) OVER (PARTITION BY virtual_device ORDER BY min(seen_at)) AS valid_to,
       physical_device, count(*) AS sightings
FROM stays
GROUP BY virtual_device, physical_device, stay
