WITH lines AS (
    SELECT fold(option_name) AS option_key, quantity, valid_from, valid_to
    FROM entitlements
    WHERE fold(metric) = 'processor' AND option_key <> ''
), days AS (
    SELECT * FROM (SELECT option_key, unnest([valid_from, valid_to + 1]) AS day FROM lines)
    WHERE day BETWEEN DATE '2026-01-01' AND DATE '9999-12-31'
    UNION
    SELECT option_key, DATE '2025-12-31' FROM entitlement_position
), held AS (
    SELECT option_key, day,
           coalesce(sum(quantity) FILTER (
               day BETWEEN coalesce(valid_from, day) AND coalesce(valid_to, day)
           ), 0)::BIGINT AS entitled
    FROM days LEFT JOIN lines USING (option_key)
    GROUP BY option_key, day
)
SELECT option_key, day, h.entitled, coalesce(p.required, 0) AS required,
       h.entitled - coalesce(p.required, 0) AS balance
FROM held h LEFT JOIN entitlement_position p USING (option_key)
QUALIFY day = DATE '2025-12-31'
     OR h.entitled <> lag(h.entitled, 1, 0) OVER (PARTITION BY option_key ORDER BY day)
