-- Tested and positive patients per state and week.
-- uses: upsert_current_patients, virus_tests
SELECT cd_uf, CAST(date_trunc('week', dt_coleta) AS DATE) AS week_start,
       count(DISTINCT (id_entidade, id_paciente)) AS tested_patients,
       count(DISTINCT (id_entidade, id_paciente)) FILTER (positive) AS positive_patients,
       positive_patients / tested_patients AS positivity
FROM virus_tests JOIN upsert_current_patients USING (id_entidade, id_paciente)
GROUP BY cd_uf, week_start
