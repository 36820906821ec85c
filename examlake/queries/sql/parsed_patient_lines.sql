-- The data lines of the unzipped patient files, split, with the reason if they are malformed.
SELECT file_name, line_no, split_part(file_name, '_', 1) AS id_entidade,
       regexp_extract(file_name, '^[^_]*_([^.]*)', 1) AS delivery,
       string_split(line_text, '|') AS fields,
       CASE WHEN len(fields) < 7 THEN 'short_line' END AS reason
FROM patient_lines
WHERE line_no <> 0 AND line_text <> ''
