-- Service rows and patients by country and state.
-- uses: serve_exams_per_patient
SELECT cd_pais, cd_uf, count(*) AS service_rows,
       count(*) FILTER (de_exame IS NULL) AS rows_without_exam,
       count(DISTINCT (id_entidade, id_paciente)) AS patients
FROM serve_exams_per_patient
GROUP BY ALL
