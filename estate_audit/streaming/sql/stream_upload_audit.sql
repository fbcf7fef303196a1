SELECT upload_id, files, last_file_id, runnable,
       count(*) FILTER (level = 'database') AS database_cells,
       count(*) FILTER (level = 'vm') AS vm_cells,
       count(*) FILTER (level = 'host') AS host_cells,
       count(*) FILTER (level = 'cluster') AS cluster_cells
FROM (SELECT upload_id, count(*) AS files, max(file_id) AS last_file_id FROM export_files GROUP BY ALL)
JOIN source_selection USING (upload_id)
LEFT JOIN audit_run_uploads USING (upload_id)
GROUP BY ALL
