WITH latest AS (
    SELECT DISTINCT ON (device_name) *
    FROM virtual_devices
    WHERE device_name IS NOT NULL
    ORDER BY collected_at DESC NULLS LAST, record_no DESC
), loads AS (
    SELECT physical_device, number_of_vms AS claimed_vms, count(v.record_no) AS found_vms,
           sum(coalesce(v.number_of_virtual_threads, v.total_number_of_threads, 0))::BIGINT AS virtual_threads,
           h.total_number_of_cores AS cores
    FROM host_specs h LEFT JOIN latest v ON v.physical_host = h.physical_device
    GROUP BY ALL
)
SELECT *, CASE WHEN cores > 0 THEN virtual_threads / cores END AS threads_per_core FROM loads
