SELECT source, format, count(*) AS records,
       coalesce(sum(len(list_distinct(json_keys(object)))), 0)::BIGINT AS entries
FROM parsed_blobs
GROUP BY ALL
