SELECT level, entity, database_name, option_key,
       symbol_of(earlier) AS old_symbol, symbol_of(later) AS new_symbol,
       if(earlier = 0, 'new', 'stronger') AS change
FROM (
    SELECT level, entity, database_name, option_key,
           max(if(complete_at < TIMESTAMP '2025-07-01', priority, 0)) AS earlier, max(priority) AS later
    FROM dated_routes
    GROUP BY ALL
)
WHERE earlier <> later
