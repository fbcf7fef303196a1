SELECT device_key, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM keyed_evidence
WHERE device_key <> ''
GROUP BY device_key
QUALIFY estimated_rows > total_rows / 1000
