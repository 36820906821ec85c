-- The analytes with different results for one patient, day and unit.
-- uses: hot_exams
SELECT id_entidade, id_paciente, dt_coleta, de_exame, de_analito, cd_unidade,
       count(DISTINCT number) + count(DISTINCT de_resultado) FILTER (number IS NULL)
           AS different_results,
       count(*) AS exam_rows,
       first(de_resultado ORDER BY number NULLS FIRST, de_resultado) AS one_result,
       last(de_resultado ORDER BY number NULLS FIRST, de_resultado) AS other_result,
       id_paciente = 'SEMCADASTRO' AS is_placeholder
FROM (
    SELECT *, CASE WHEN regexp_full_match(de_resultado, '-?[0-9]+([.,][0-9]+)?')
                   THEN try_cast(replace(de_resultado, ',', '.') AS DOUBLE) END AS number
    FROM hot_exams
    WHERE dt_coleta IS NOT NULL AND de_analito <> ''
)
GROUP BY ALL
HAVING different_results > 1
