SELECT result, symbol_of(priority) AS symbol,
       CASE fold(result) WHEN 'used' THEN '+' WHEN 'historical' THEN '~' WHEN 'cloned' THEN '#'
            WHEN 'verify' THEN '^' ELSE '' END AS symbol_if_stripped,
       count(DISTINCT record_no) AS records
FROM keyed_evidence
GROUP BY ALL
