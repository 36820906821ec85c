-- The exams, analytes and units in use.
-- uses: hot_exams
SELECT de_exame, de_analito, cd_unidade, count(*) AS exam_rows,
       count(DISTINCT id_entidade) AS hospitals,
       first(de_valor_referencia ORDER BY range_rows DESC, de_valor_referencia)
           FILTER (de_valor_referencia <> '') AS usual_range,
       count(nullif(cd_unidade, '')) OVER (PARTITION BY de_exame, de_analito) > 1 AS unit_conflict
FROM (
    SELECT *, count(*) OVER (PARTITION BY de_exame, de_analito, cd_unidade, de_valor_referencia)
               AS range_rows
    FROM hot_exams
)
GROUP BY de_exame, de_analito, cd_unidade
