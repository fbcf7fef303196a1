WITH sizes AS (
    SELECT 'evidence' AS report, count(*) AS row_count FROM usage_evidence
    UNION ALL SELECT 'databases', count(*) FROM keyed_databases
    UNION ALL SELECT 'vms', count(*) FROM vm_report
    UNION ALL SELECT 'hosts', 0
    UNION ALL SELECT 'clusters', 0
)
SELECT report, row_count, count(*)::INTEGER AS column_count
FROM sizes JOIN report_layout USING (report)
GROUP BY ALL
