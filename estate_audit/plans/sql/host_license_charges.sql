WITH terms AS (
    SELECT h.physical_device, h.contract_ref, h.metric, honors_capping, counts_sockets, allows_standby
    FROM (SELECT DISTINCT ON (physical_device) * FROM agreement_hosts ORDER BY record_no) h
    LEFT JOIN (SELECT DISTINCT ON (contract_ref) * FROM agreement_terms ORDER BY record_no) USING (contract_ref)
), placed AS (
    SELECT virtual_device AS device_name, physical_device, max(lscpu_total_threads) AS threads,
           bool_and((capped AND lscpu_total_threads > 0) IS TRUE) AS is_capped
    FROM vm_report WHERE physical_device <> '' GROUP BY ALL
), charging AS (
    SELECT physical_device, option_key, is_capped, fold(product_edition) AS edition,
           if(row_number() OVER (PARTITION BY physical_device, option_key, c.device_name) = 1, threads, 0) AS threads
    FROM database_cells c
    JOIN keyed_databases d ON d.device_name = c.device_name AND d.database_name IS NOT DISTINCT FROM c.database_name
    JOIN placed v ON v.device_name = c.device_name
    LEFT JOIN terms USING (physical_device)
    LEFT JOIN (SELECT DISTINCT ON (device_name, database_name) * FROM database_profiles ORDER BY record_no) p
      ON p.device_name = c.device_name AND p.database_name = c.database_name
    WHERE priority = 4 AND (allows_standby AND fold(database_role) = 'standby') IS NOT TRUE
), charged AS (
    SELECT physical_device, option_key, count(*) AS databases, sum(threads)::BIGINT AS threads,
           bool_and(is_capped) AS all_capped, bool_and(edition IS NOT DISTINCT FROM 'standard') AS all_standard
    FROM charging GROUP BY ALL
)
SELECT physical_device, option_key, contract_ref,
       if(fold(terms.metric) = 'named user', 'named user', 'processor') AS metric, databases,
       CASE WHEN counts_sockets AND all_standard THEN 'sockets'
            WHEN honors_capping AND all_capped AND threads < total_number_of_cores THEN 'capped'
            ELSE 'cores' END AS basis,
       CASE basis WHEN 'sockets' THEN total_number_of_processors WHEN 'capped' THEN threads
            ELSE total_number_of_cores END AS units,
       ceil(units * if(basis = 'sockets', 1, oracle_core_factor))::BIGINT AS processors
FROM charged JOIN hosts_discovered USING (physical_device) LEFT JOIN terms USING (physical_device)
