-- Frequent sets are grown one option at a time, each with the list of databases that use it.
WITH RECURSIVE uses AS (
    SELECT dense_rank() OVER (ORDER BY device_key, db_key) AS db, option_key
    FROM best_evidence
    WHERE symbol = '+'
), users AS (
    SELECT option_key, list(db) AS dbs, (SELECT max(db) FROM uses) AS n FROM uses GROUP BY option_key
), grown AS (
    SELECT [option_key] AS options, dbs, n FROM users
    UNION ALL
    SELECT list_append(g.options, u.option_key), list_intersect(g.dbs, u.dbs) AS shared, g.n
    FROM grown g JOIN users u ON u.option_key > g.options[-1]
    WHERE len(shared) >= 2 AND 100 * len(shared) >= g.n
)
SELECT array_to_string(options, ';') AS bundle, len(options)::INTEGER AS option_count,
       len(dbs) AS database_count, len(dbs) / n AS share
FROM grown
WHERE len(options) >= 2
