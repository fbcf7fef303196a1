-- Every record of every well-formed uploaded JSON file.
SELECT file_id, upload_id, export_name, is_current,
       generate_subscripts(records, 1)::INTEGER AS position, unnest(records) AS record
FROM (
    SELECT v.*, v.file_name[:-6] AS export_name,
           json_extract(if(json_valid(content), content, NULL), '$[*]') AS records
    FROM export_file_validation v JOIN export_files USING (file_id)
    WHERE status = 'ok' AND v.file_name LIKE '%.json'
)
