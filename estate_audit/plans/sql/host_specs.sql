WITH first_records AS (
    SELECT * FROM physical_hosts
    WHERE device_name <> ''
    QUALIFY record_no = min(record_no) OVER (PARTITION BY device_name)
), with_blobs AS (
    SELECT *, format = 'json' AS is_json,
           TRY_CAST(regexp_extract(texts['# CPU'], '^[0-9]+$') AS BIGINT) AS sockets,
           TRY_CAST(regexp_extract(texts['# Cores'], '^[0-9]+$') AS BIGINT) AS cores
    FROM first_records
    LEFT JOIN blob_maps
      ON blob_source = 'physical_hosts'
     AND blob_no = if(lower(virtualization_type) = 'vmware', record_no, NULL)
)
SELECT device_name AS physical_device, virtualization_type, cluster_name, operating_system_type,
       if(is_json AND map_contains(texts, 'ESX Version'), texts['ESX Version'], esx_version)
           AS esx_version,
       CASE WHEN wholes['# CPU'] IS NOT NULL THEN wholes['# CPU']
            WHEN is_json AND total_number_of_processors <= 1 THEN coalesce(sockets, 1)
            ELSE total_number_of_processors END AS total_number_of_processors,
       CASE WHEN wholes['Cores per CPU'] IS NOT NULL THEN wholes['Cores per CPU']
            WHEN is_json AND map_contains(texts, 'Cores per CPU') THEN 0
            ELSE cores_per_cpu END AS cores_per_cpu,
       CASE WHEN wholes['# Cores'] IS NOT NULL THEN wholes['# Cores']
            WHEN is_json AND total_number_of_cores <= 1 THEN coalesce(cores, 1)
            ELSE total_number_of_cores END AS total_number_of_cores,
       if(is_json AND total_number_of_threads <= 1, 2 * coalesce(cores, 1), total_number_of_threads)
           AS total_number_of_threads,
       cpu_model, oracle_core_factor,
       coalesce(manufacturer, if(is_json, nullif(texts['Vendor'], ''), NULL)) AS manufacturer,
       model, number_of_vms
FROM with_blobs
