-- The patients with several accepted rows, and the service rows that this adds.
-- uses: hot_patients, hot_exams
SELECT id_entidade, id_paciente, count(*) AS patient_rows, count(DISTINCT delivery) AS deliveries,
       coalesce(max(exams), 0) AS exam_rows,
       (patient_rows - 1) * greatest(exam_rows, 1) AS surplus_rows,
       count(DISTINCT cd_uf IS NOT DISTINCT FROM 'SP') = 2 AS both_routes
FROM hot_patients
LEFT JOIN (SELECT id_entidade, id_paciente, count(*) AS exams FROM hot_exams GROUP BY ALL)
    USING (id_entidade, id_paciente)
GROUP BY id_entidade, id_paciente
HAVING count(*) > 1
