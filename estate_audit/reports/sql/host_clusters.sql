-- Each host whose first record names an exported cluster.
SELECT device_name AS physical_device, cluster_name
FROM (SELECT * FROM physical_hosts QUALIFY record_no = min(record_no) OVER (PARTITION BY device_name))
WHERE device_name <> ''
  AND cluster_name <> ''
  AND cluster_name IN (SELECT device_name FROM virtualization_clusters)
