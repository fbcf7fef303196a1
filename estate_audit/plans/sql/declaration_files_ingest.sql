WITH headers AS (
    SELECT file_id, fold(cell) AS header, min(cell_no) AS cell_no
    FROM csv_cells
    WHERE line_no = 1
    GROUP BY ALL
), records AS (
    SELECT upload_id, (line_no - 1)::INTEGER AS position,
           max(nullif(cell, '')) FILTER (header = 'virtual device') AS virtual_device,
           max(nullif(cell, '')) FILTER (header = 'physical host') AS physical_device,
           max(nullif(cell, '')) FILTER (header = 'manufacturer') AS manufacturer,
           max(nullif(cell, '')) FILTER (header = 'model') AS model,
           max(nullif(cell, '')) FILTER (header = 'cpu model') AS cpu_model,
           max(cell) FILTER (header = '# processors') AS sockets,
           max(cell) FILTER (header = 'cores per cpu') AS per_socket,
           max(cell) FILTER (header = 'total cores') AS cores
    FROM csv_cells JOIN export_file_validation USING (file_id) LEFT JOIN headers USING (file_id, cell_no)
    WHERE line_no > 1 AND is_current AND status = 'ok'
    GROUP BY ALL
)
SELECT * EXCLUDE (sockets, per_socket, cores), whole(sockets) AS total_number_of_processors,
       whole(per_socket) AS cores_per_cpu, whole(cores) AS total_number_of_cores
FROM records
