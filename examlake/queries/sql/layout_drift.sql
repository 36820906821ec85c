-- Each unzipped file's header and field counts against its layout.
WITH lines AS (
    SELECT 'patients' AS file_role, *,
           ['id_paciente', 'ic_sexo', 'aa_nascimento', 'cd_uf', 'cd_municipio', 'cd_cepreduzido',
            'cd_pais'] AS layout
    FROM patient_lines
    UNION ALL
    SELECT 'exams', *,
           ['id_paciente', 'dt_coleta', 'de_origem', 'de_exame', 'de_analito', 'de_resultado',
            'cd_unidade', 'de_valor_referencia']
    FROM exam_lines
), measured AS (
    SELECT *,
           CASE WHEN line_no <> 0 AND line_text <> ''
                THEN len(string_split(line_text, '|')) - len(layout) END AS surplus,
           string_split(lower(regexp_replace(line_text, '^\x{FEFF}', '')), '|') AS names
    FROM lines
)
SELECT file_role, file_name, bool_or(line_no = 0 AND names = layout) AS header_ok,
       count(*) FILTER (line_no <> 0 AND line_text = '') AS empty_lines,
       count(*) FILTER (surplus < 0) AS short_lines,
       count(*) FILTER (surplus = 0) AS exact_lines,
       count(*) FILTER (surplus > 0) AS long_lines
FROM measured
GROUP BY ALL
