WITH delivered AS (
    SELECT coalesce(strftime(utc(collected_at), '%Y-%m'), 'undated') AS batch,
           device_key, db_key, option_key, max(priority) AS priority
    FROM keyed_evidence
    WHERE option_key IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT batch, priority, max(priority) OVER (
        PARTITION BY device_key, db_key, option_key
        ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS known
    FROM delivered
), outcomes AS (
    SELECT batch, count(*) FILTER (known IS NULL) AS inserted,
           count(*) FILTER (priority > known) AS strengthened,
           count(*) FILTER (priority <= known) AS unchanged
    FROM compared
    GROUP BY batch
)
SELECT *, (sum(inserted) OVER (ORDER BY batch))::BIGINT AS table_rows FROM outcomes
