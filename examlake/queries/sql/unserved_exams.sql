-- The ids with accepted exams but no accepted patient row.
-- uses: hot_patients, hot_exams
SELECT id_entidade, id_paciente, if(sent, 'patient_rejected', 'patient_unknown') AS cause,
       count(*) AS exam_rows, min(dt_coleta) AS first_collected, max(dt_coleta) AS last_collected
FROM hot_exams
ANTI JOIN hot_patients USING (id_entidade, id_paciente)
LEFT JOIN (SELECT DISTINCT id_entidade, id_paciente, true AS sent FROM raw_patients)
    USING (id_entidade, id_paciente)
GROUP BY ALL
