-- The raw rows of the unzipped exam files.
-- uses: parsed_exam_lines
SELECT fields[1] AS id_paciente, dt_coleta, fields[3] AS de_origem, fields[4] AS de_exame,
       fields[5] AS de_analito, fields[6] AS de_resultado, fields[7] AS cd_unidade,
       fields[8] AS de_valor_referencia, DATE '2021-06-12' AS data_carga, id_entidade, delivery
FROM parsed_exam_lines
WHERE reason IS NULL
