WITH releases AS (
    SELECT *, coalesce(nullif(fold(product_edition), ''), 'unknown') AS edition,
           count(*) OVER (PARTITION BY edition, product_version) AS all_databases
    FROM keyed_databases
)
SELECT edition, product_version, option_key, count(*) AS using_databases, all_databases,
       count(*) / all_databases AS share
FROM releases r
JOIN database_cells c
  ON c.device_name IS NOT DISTINCT FROM r.device_name
 AND c.database_name IS NOT DISTINCT FROM r.database_name
WHERE priority = 4
GROUP BY edition, product_version, option_key, all_databases
