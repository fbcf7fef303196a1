WITH bought AS (
    SELECT fold(option_name) AS option_key, sum(quantity)::BIGINT AS quantity
    FROM entitlements
    WHERE fold(metric) = 'processor'
      AND option_key <> ''
      AND (valid_from IS NULL OR valid_from <= DATE '2025-12-31')
      AND (valid_to IS NULL OR valid_to >= DATE '2025-12-31')
    GROUP BY ALL
)
SELECT option_key, coalesce(quantity, 0) AS entitled, coalesce(weighted_cores, 0) AS required,
       entitled - required AS balance, coalesce(d.unsized_hosts, 0) AS unsized_hosts
FROM bought FULL JOIN (SELECT * FROM license_demand WHERE symbol = '+') d USING (option_key)
