WITH entries AS (
    SELECT b.source, b.record_no, e.key AS entry_key, b.format,
           CASE WHEN e.type IN ('VARCHAR', 'BOOLEAN') THEN e.value ->> '$' END AS value
    FROM parsed_blobs b, json_each(b.object) e
    QUALIFY e.id = max(e.id) OVER (PARTITION BY b.source, b.record_no, e.key)
)
SELECT *, whole(value) AS whole FROM entries
