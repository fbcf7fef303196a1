WITH delays AS (
    SELECT utc(collected_at)::DATE AS day,
           (max(epoch_us(collected_at)) OVER (ORDER BY record_no) - epoch_us(collected_at)) // 1000000 AS delay
    FROM (SELECT DISTINCT record_no, collected_at FROM usage_evidence WHERE collected_at IS NOT NULL)
)
SELECT day, count(*) AS records, count(*) FILTER (delay > 86400) AS late_records,
       max(delay) AS max_delay_seconds
FROM delays
GROUP BY day
