WITH counted AS (
    SELECT f.*,
           regexp_full_match(file_name, 'host_declarations\.csv|(usage_evidence|installed_databases'
               || '|virtual_devices|all_devices|physical_hosts|virtualization_clusters)\.json') AS known,
           CASE WHEN file_name LIKE '%.csv' THEN if(length(regexp_replace(content, '[^"]', '', 'g')) % 2 = 0,
                                                   c.records, NULL)
                WHEN json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
                THEN json_array_length(document)::BIGINT END AS records
    FROM (SELECT *, if(json_valid(content), content, NULL) AS document FROM export_files) f
    LEFT JOIN (
        SELECT file_id, max(line_no) - 1 AS records
        FROM csv_cells
        GROUP BY file_id
        HAVING list_has_all(list(fold(cell)) FILTER (line_no = 1), ['virtual device', 'physical host'])
    ) c USING (file_id)
)
SELECT file_id, upload_id, file_name,
       CASE WHEN NOT known THEN 'ignored'
            WHEN fold(content) = '' THEN 'empty'
            WHEN records IS NULL THEN 'malformed'
            ELSE 'ok' END AS status,
       if(known, records, NULL) AS record_count,
       file_id = max(file_id) OVER (PARTITION BY upload_id, file_name) AS is_current
FROM counted
