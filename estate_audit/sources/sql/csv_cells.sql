-- Every cell of every uploaded declaration file. Line 1 is the header.
WITH split_files AS (
    SELECT file_id, regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS lines
    FROM export_files
    WHERE file_name = 'host_declarations.csv'
), split_lines AS (
    SELECT file_id, generate_subscripts(lines, 1) AS line_no,
           regexp_extract_all(unnest(lines) || ',', '((?:"[^"]*"|[^",])*),', 1) AS cells
    FROM split_files
)
SELECT file_id, line_no, cell_no, if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell) AS cell
FROM (SELECT *, generate_subscripts(cells, 1) AS cell_no, unnest(cells) AS cell FROM split_lines)
