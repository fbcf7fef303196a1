SELECT *, (last_sampled - last_used)::INTEGER AS idle_days
FROM (
    SELECT device_key, db_key, option_key,
           max(real_date(last_usage_date)) AS last_used, max(real_date(last_sample_date)) AS last_sampled
    FROM keyed_evidence
    WHERE priority = 4 AND option_key IS NOT NULL
    GROUP BY ALL
)
WHERE last_sampled - last_used > 365
