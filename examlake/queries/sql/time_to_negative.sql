-- From each patient's first positive day to the next day with only negative tests.
-- uses: virus_tests
WITH days AS (
    SELECT id_entidade, id_paciente, dt_coleta, bool_or(positive) AS positive
    FROM virus_tests
    GROUP BY ALL
), cases AS (
    SELECT id_entidade, id_paciente, min(dt_coleta) AS first_positive
    FROM days
    WHERE positive
    GROUP BY ALL
)
SELECT id_entidade, id_paciente, first_positive,
       min(dt_coleta) FILTER (NOT positive AND dt_coleta > first_positive) AS first_negative,
       CAST(first_negative - first_positive AS INT) AS days_to_negative,
       max(dt_coleta) AS last_tested
FROM cases JOIN days USING (id_entidade, id_paciente)
GROUP BY id_entidade, id_paciente, first_positive
