-- New cases per municipality and day, with their weekly average and running total.
-- uses: upsert_current_patients, virus_tests
WITH cases AS (
    SELECT id_entidade, id_paciente, min(dt_coleta) AS case_date
    FROM virus_tests
    WHERE positive
    GROUP BY ALL
), daily AS (
    SELECT cd_uf, cd_municipio, case_date, count(*) AS new_cases
    FROM cases JOIN upsert_current_patients USING (id_entidade, id_paciente)
    GROUP BY ALL
)
SELECT *, sum(new_cases) OVER (place RANGE INTERVAL 6 DAYS PRECEDING) / 7 AS average_7d,
       CAST(sum(new_cases) OVER place AS BIGINT) AS total_cases
FROM daily
WINDOW place AS (PARTITION BY cd_uf, cd_municipio ORDER BY case_date)
