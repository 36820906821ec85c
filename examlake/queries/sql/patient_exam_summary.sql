-- The exams of each accepted patient, summed up.
-- uses: hot_patients, hot_exams
SELECT id_entidade, id_paciente, count(de_exame) AS exam_rows,
       count(DISTINCT de_exame) AS exam_kinds, count(DISTINCT dt_coleta) AS collection_days,
       min(dt_coleta) AS first_collected, max(dt_coleta) AS last_collected
FROM (SELECT DISTINCT id_entidade, id_paciente FROM hot_patients)
LEFT JOIN hot_exams USING (id_entidade, id_paciente)
GROUP BY ALL
