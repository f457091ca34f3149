WITH lines AS (
    SELECT file_name, line_text, [
        nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS found
    FROM invoice_csv
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name) AND trim(line_text, ' ') <> ''
)
SELECT fields[1] AS invoice_no, fields[2] AS stock_code, fields[3] AS description, fields[4] AS quantity,
       fields[5] AS invoice_date, fields[6] AS unit_price, fields[7] AS customer_no, fields[8] AS country,
       if(fields IS NULL, line_text, NULL) AS malformed_line, file_name AS _source_file
FROM (SELECT *, if(len(found) = 8, found, NULL) AS fields FROM lines)
