-- The positive values that moved over threefold since a sample of the last seven days.
-- uses: measurements
SELECT *, lag(dt_coleta) OVER timeline AS previous_date,
       lag(result_value) OVER timeline AS previous_value,
       id_paciente = 'SEMCADASTRO' AS is_placeholder
FROM (
    SELECT id_entidade, id_paciente, dt_coleta, de_exame, de_analito, cd_unidade,
           last(result_value ORDER BY data_carga, result_value) AS result_value
    FROM measurements
    WHERE dt_coleta IS NOT NULL AND de_analito <> '' AND measurements.result_value > 0
    GROUP BY ALL
)
WINDOW timeline AS (
    PARTITION BY id_entidade, id_paciente, de_exame, de_analito, cd_unidade ORDER BY dt_coleta)
QUALIFY dt_coleta - previous_date <= 7
    AND (result_value > 3 * previous_value OR previous_value > 3 * result_value)
