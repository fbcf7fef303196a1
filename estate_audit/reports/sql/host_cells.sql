-- The strongest result of each option on each discovered host.
SELECT physical_device, option_key, max(priority) AS priority
FROM discovered_placements JOIN database_cells USING (device_name)
GROUP BY ALL
