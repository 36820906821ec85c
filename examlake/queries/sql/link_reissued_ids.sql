-- The ids that equal blood counts connect, by transitive closure.
-- uses: hot_exams
WITH RECURSIVE panels AS (
    SELECT id_entidade, id_paciente, dt_coleta,
           list_sort(list(DISTINCT [de_analito, de_resultado])) AS pairs
    FROM hot_exams
    WHERE dt_coleta IS NOT NULL AND de_exame = 'Hemograma' AND de_analito <> ''
    GROUP BY ALL
), links AS (
    SELECT DISTINCT id_entidade, a.id_paciente, b.id_paciente AS other
    FROM panels a JOIN panels b USING (id_entidade, dt_coleta, pairs)
    WHERE len(pairs) >= 8 AND a.id_paciente <> b.id_paciente
), reachable AS (
    SELECT * FROM links
    UNION
    SELECT r.id_entidade, r.id_paciente, l.other
    FROM reachable r JOIN links l ON r.id_entidade = l.id_entidade AND r.other = l.id_paciente
)
SELECT id_entidade, id_paciente, min(other) AS person_id, count(*) AS group_size
FROM reachable
GROUP BY ALL
