-- Every blob with its format, rewritten token by token as JSON in which numbers are strings.
WITH blobs AS (
    SELECT 'virtual_devices' AS source, record_no, raw_data FROM virtual_devices
    UNION ALL SELECT 'physical_hosts', record_no, raw_data FROM physical_hosts
    UNION ALL SELECT 'virtualization_clusters', record_no, raw_data FROM virtualization_clusters
), tokenized AS (
    SELECT *,
           regexp_extract_all(raw_data, '(?s)"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|[\w.+-]+|.') AS tokens
    FROM blobs
), rewritten AS (
    SELECT *, array_to_string(list_transform(tokens, lambda t: CASE
        WHEN t = 'None' THEN 'null'
        WHEN t IN ('True', 'False') THEN lower(t)
        WHEN regexp_full_match(t, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN '"' || t || '"'
        WHEN t LIKE '''%''' THEN '"' || replace(replace(t[2:-2], '"', '\"'), '\''', '''') || '"'
        ELSE t END), '') AS text
    FROM tokenized
), checked AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS object
    FROM rewritten
)
SELECT source, record_no, object,
       CASE WHEN coalesce(fold(raw_data), '') = '' THEN 'blank'
            WHEN object IS NULL THEN 'unreadable'
            WHEN json_valid(raw_data) THEN 'json'
            ELSE 'literal' END AS format
FROM checked
