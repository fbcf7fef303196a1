-- Each declared host, as its first declaration describes it.
SELECT * EXCLUDE (record_no, virtual_device),
       'DECLARED' AS cluster_name, 'unknown' AS operating_system_type, 'N/A' AS esx_version
FROM valid_declarations
QUALIFY record_no = min(record_no) OVER (PARTITION BY physical_device)
