-- The data lines of the unzipped exam files, split, with the reason if they are malformed.
SELECT file_name, line_no, split_part(file_name, '_', 1) AS id_entidade,
       regexp_extract(file_name, '^[^_]*_([^.]*)', 1) AS delivery,
       string_split(line_text, '|') AS fields,
       CASE WHEN regexp_full_match(fields[2], '\d\d?/\d\d?/\d{4}') AND fields[2] NOT LIKE '%/0000'
            THEN CAST(try_strptime(fields[2], '%d/%m/%Y') AS DATE) END AS dt_coleta,
       CASE WHEN len(fields) < 8 THEN 'short_line'
            WHEN fields[2] <> '' AND dt_coleta IS NULL THEN 'bad_date' END AS reason
FROM exam_lines
WHERE line_no <> 0 AND line_text <> ''
