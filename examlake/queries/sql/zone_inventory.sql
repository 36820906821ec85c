-- What each raw delivery holds.
SELECT table_name, id_entidade, delivery, count(*) AS row_count,
       count(DISTINCT nullif(id_paciente, '')) AS patient_ids,
       min(data_carga) AS first_loaded, max(data_carga) AS last_loaded
FROM (
    SELECT 'patients' AS table_name, * FROM raw_patients
    UNION ALL BY NAME
    SELECT 'exams' AS table_name, * FROM raw_exams
)
GROUP BY ALL
