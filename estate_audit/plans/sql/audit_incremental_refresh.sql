SELECT level, entity, database_name, option_key, symbol_of(priority) AS symbol,
       CASE WHEN complete_at < TIMESTAMP '2025-04-01' THEN 1
            WHEN complete_at < TIMESTAMP '2025-07-01' THEN 2
            WHEN complete_at < TIMESTAMP '2025-10-01' THEN 3
            ELSE 4 END AS since_batch
FROM dated_routes
QUALIFY row_number() OVER (
    PARTITION BY level, entity, database_name, option_key ORDER BY priority DESC, complete_at
) = 1
