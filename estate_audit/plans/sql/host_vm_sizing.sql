SELECT physical_device, count(*) AS vm_rows,
       sum(coalesce(v.number_of_virtual_threads, 0))::BIGINT AS number_of_virtual_threads,
       sum(coalesce(v.cpu_threads, 0))::BIGINT AS cpu_threads,
       sum(coalesce(v.lscpu_total_threads, 0))::BIGINT AS lscpu_total_threads,
       CASE WHEN count(v.number_of_virtual_threads) + count(v.cpu_threads) + count(v.lscpu_total_threads) = 0
            THEN 'NO VIRTUAL SIZING DATA FOUND' END AS sizing_note
FROM vm_inventory v
WHERE physical_device <> '' AND virtual_device IN (SELECT device_name FROM installed_databases)
GROUP BY physical_device
