SELECT device_name, database_name, record_no, product_edition, product_version, full_version,
       instance_status, source,
       min(utc(collected_at)) OVER db AS first_seen, max(utc(collected_at)) OVER db AS last_seen,
       count(*) OVER db AS sightings
FROM installed_databases
WINDOW db AS (PARTITION BY device_name, database_name)
QUALIFY row_number() OVER (db ORDER BY collected_at DESC NULLS LAST, record_no DESC) = 1
