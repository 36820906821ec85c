-- The last two days' results of each patient and analyte.
-- uses: hot_exams
SELECT id_entidade, id_paciente, de_exame, de_analito, days[1] AS last_date,
       results[1] AS last_result, days[2] AS previous_date, results[2] AS previous_result,
       len(days) AS collection_days
FROM (
    SELECT id_entidade, id_paciente, de_exame, de_analito,
           list(dt_coleta ORDER BY dt_coleta DESC) AS days,
           list(day_result ORDER BY dt_coleta DESC) AS results
    FROM (
        SELECT id_entidade, id_paciente, de_exame, de_analito, dt_coleta,
               first(de_resultado ORDER BY data_carga DESC, de_resultado DESC) AS day_result
        FROM hot_exams
        WHERE dt_coleta IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
)
