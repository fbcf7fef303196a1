-- Each blob's format, and its entries as maps from key to text and to whole number.
SELECT source AS blob_source, record_no AS blob_no, format, texts, wholes
FROM parsed_blobs
LEFT JOIN (
    SELECT source, record_no,
           map(list(entry_key ORDER BY entry_key), list(value ORDER BY entry_key)) AS texts,
           map(list(entry_key ORDER BY entry_key), list(whole ORDER BY entry_key)) AS wholes
    FROM blob_entries
    GROUP BY ALL
) USING (source, record_no)
