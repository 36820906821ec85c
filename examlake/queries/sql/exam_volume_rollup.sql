-- Exam rows and patients at four depths.
-- uses: hot_exams
SELECT CAST(3 - bit_count(grouping(id_entidade, de_origem, month_start)) AS INT) AS depth,
       id_entidade, de_origem, month_start, count(*) AS exam_rows,
       count(DISTINCT (id_entidade, id_paciente)) AS patients
FROM (SELECT *, CAST(date_trunc('month', dt_coleta) AS DATE) AS month_start FROM hot_exams)
GROUP BY ROLLUP (id_entidade, de_origem, month_start)
HAVING count(*) > 0
