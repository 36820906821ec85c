-- Each state's ten most ordered exams.
-- uses: serve_exams_per_patient
SELECT cd_uf,
       CAST(row_number() OVER (PARTITION BY cd_uf ORDER BY order_count DESC, de_exame) AS INT)
           AS exam_rank,
       de_exame, order_count
FROM (
    SELECT cd_uf, de_exame, count(DISTINCT (id_entidade, id_paciente, dt_coleta)) AS order_count
    FROM serve_exams_per_patient
    WHERE de_exame IS NOT NULL
    GROUP BY ALL
)
QUALIFY exam_rank <= 10
