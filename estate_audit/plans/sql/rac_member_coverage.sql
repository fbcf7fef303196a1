WITH listed AS (
    SELECT fold(device_name) AS device_key, fold(database_name) AS db_key, rac_hosts
    FROM installed_databases
), members AS (
    SELECT db_key, fold(piece) AS member_key, count(DISTINCT device_key) AS named_by
    FROM (SELECT *, unnest(string_split(rac_hosts, ',')) AS piece FROM listed)
    GROUP BY ALL
)
SELECT *,
       EXISTS (SELECT 1 FROM listed l
               WHERE l.device_key = m.member_key AND l.db_key IS NOT DISTINCT FROM m.db_key) AS installed,
       EXISTS (SELECT 1 FROM keyed_evidence e
               WHERE e.device_key = m.member_key AND e.db_key IS NOT DISTINCT FROM m.db_key) AS scanned
FROM members m
WHERE member_key <> ''
