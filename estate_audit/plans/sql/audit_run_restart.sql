SELECT '20260101_000000' AS run_stamp, *
FROM (
    SELECT 'evidence' AS report, count(*) AS row_count, 0::BIGINT AS symbol_cells FROM usage_evidence
    UNION ALL
    SELECT 'databases', count(*), (SELECT count(*) FROM database_cells) FROM keyed_databases
    UNION ALL
    SELECT 'vms', count(*),
           (SELECT count(*) FROM audit_run JOIN virtual_devices ON level = 'vm' AND entity = device_name)
    FROM vm_report
    UNION ALL
    SELECT 'hosts', count(*), (SELECT count(*) FROM host_cells) FROM hosts_discovered
    UNION ALL
    SELECT 'clusters', count(*), (SELECT count(*) FROM audit_run WHERE level = 'cluster')
    FROM cluster_specs
)
