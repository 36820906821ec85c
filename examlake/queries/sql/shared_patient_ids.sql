-- The ids of several hospitals, with their pairs across hospitals.
-- uses: hot_patients, hot_exams
WITH uses AS (
    SELECT id_paciente, count(DISTINCT id_entidade) AS hospitals,
           count(cd_pais) AS patient_rows, count(de_exame) AS exam_rows
    FROM (SELECT * FROM hot_patients UNION ALL BY NAME SELECT * FROM hot_exams)
    GROUP BY ALL
), crossed AS (
    SELECT id_paciente, count(*) AS pairs
    FROM hot_patients p JOIN hot_exams e USING (id_paciente)
    WHERE p.id_entidade <> e.id_entidade
    GROUP BY ALL
)
SELECT uses.*, coalesce(pairs, 0) AS false_pairs
FROM uses LEFT JOIN crossed USING (id_paciente)
WHERE hospitals > 1
