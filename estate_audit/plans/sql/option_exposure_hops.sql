WITH RECURSIVE neighbours AS (
    SELECT DISTINCT a.physical_host AS here, b.physical_host AS there
    FROM virtual_devices a JOIN virtual_devices b USING (device_name)
    WHERE device_name <> '' AND a.physical_host <> '' AND b.physical_host <> ''
), reached(option_key, physical_device, hops) USING KEY (option_key, physical_device) AS (
    SELECT option_key, physical_device, 0 FROM host_cells WHERE priority = 4
    UNION ALL
    SELECT DISTINCT r.option_key, there, r.hops + 1
    FROM reached r
    JOIN neighbours ON here = r.physical_device
    ANTI JOIN recurring.reached known ON known.option_key = r.option_key AND known.physical_device = there
)
SELECT option_key, physical_device, cluster_name, hops
FROM reached LEFT JOIN host_specs USING (physical_device)
