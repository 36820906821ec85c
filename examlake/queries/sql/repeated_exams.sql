-- The exam records that came more than once.
-- uses: hot_exams
SELECT id_entidade, id_paciente, dt_coleta, de_origem, de_exame, de_analito, de_resultado,
       cd_unidade, de_valor_referencia, count(*) AS copies, count(DISTINCT delivery) AS deliveries,
       min(data_carga) AS first_loaded, max(data_carga) AS last_loaded
FROM hot_exams
GROUP BY ALL
HAVING count(*) > 1
