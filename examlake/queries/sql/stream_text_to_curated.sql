-- Each exam line with its zone and reasons.
-- uses: parsed_exam_lines
WITH records AS (
    SELECT file_name, line_no, id_entidade, delivery, good[1] AS id_paciente,
           CASE WHEN reason IS NULL THEN dt_coleta END AS dt_coleta,
           good[3] AS de_origem, good[4] AS de_exame, good[5] AS de_analito,
           trim(regexp_replace(lower(good[6]), '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g'), ' ')
               AS de_resultado,
           good[7] AS cd_unidade, good[8] AS de_valor_referencia, reason,
           list_filter([
               reason,
               CASE WHEN id_paciente = '' THEN 'id_paciente' END,
               CASE WHEN de_origem = '' THEN 'de_origem' END,
               CASE WHEN de_exame = '' THEN 'de_exame' END,
               CASE WHEN de_resultado = '' THEN 'de_resultado' END
           ], lambda failed: failed IS NOT NULL) AS reasons
    FROM (SELECT *, CASE WHEN reason IS NULL THEN fields END AS good FROM parsed_exam_lines)
)
SELECT * EXCLUDE (reason, reasons),
       CASE WHEN reason IS NOT NULL THEN 'malformed'
            WHEN len(reasons) > 0 THEN 'rejected'
            ELSE 'hot' END AS zone,
       reasons AS reject_reasons
FROM records
