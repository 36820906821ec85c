-- The share of rejected exams per hospital and load day.
-- uses: curate_exams
SELECT id_entidade, data_carga, count(*) AS exam_rows,
       count(*) FILTER (zone = 'rejected') AS rejected_rows,
       rejected_rows / exam_rows AS reject_rate, rejected_rows * 10 > exam_rows AS alert
FROM curate_exams
GROUP BY id_entidade, data_carga
