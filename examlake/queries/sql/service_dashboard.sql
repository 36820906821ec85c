-- Rows, patients and positivity per route, panel and label.
-- uses: serve_exams_per_patient
WITH labelled AS (
    SELECT route, (id_entidade, id_paciente) AS patient, de_exame,
           de_exame = 'RT-PCR' AND de_resultado IN ('detectado', 'não detectado') AS tested,
           de_exame = 'RT-PCR' AND de_resultado = 'detectado' AS positive,
           unnest(['total', 'state', 'hospital', 'sex', 'age_band', 'month', 'exam']) AS panel,
           unnest([
               'all', cd_uf, id_entidade, ic_sexo,
               CASE WHEN regexp_full_match(vl_idade, '[0-9]+') AND try_cast(vl_idade AS INT) < 120
                    THEN CAST(try_cast(vl_idade AS INT) // 10 * 10 AS VARCHAR) END,
               CAST(CAST(date_trunc('month', dt_coleta) AS DATE) AS VARCHAR), de_exame
           ]) AS label
    FROM serve_exams_per_patient
)
SELECT route, panel, label, count(*) AS service_rows, count(de_exame) AS exam_rows,
       count(DISTINCT patient) AS patients,
       count(DISTINCT patient) FILTER (tested) AS tested_patients,
       count(DISTINCT patient) FILTER (positive) AS positive_patients,
       positive_patients / nullif(tested_patients, 0) AS positivity
FROM labelled
GROUP BY route, panel, label
