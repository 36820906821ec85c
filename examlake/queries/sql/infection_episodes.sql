-- Each patient's infections, walking through the positive days one at a time.
-- uses: virus_tests
WITH RECURSIVE days AS (
    SELECT *, row_number() OVER (PARTITION BY id_entidade, id_paciente ORDER BY dt_coleta) AS n
    FROM (SELECT DISTINCT id_entidade, id_paciente, dt_coleta FROM virus_tests WHERE positive)
), walk AS (
    SELECT *, dt_coleta AS start_date, 1 AS episode_no FROM days WHERE n = 1
    UNION ALL
    SELECT d.*, if(d.dt_coleta - start_date >= 90, d.dt_coleta, start_date),
           episode_no + if(d.dt_coleta - start_date >= 90, 1, 0)
    FROM walk w
    JOIN days d ON (d.id_entidade, d.id_paciente, d.n) = (w.id_entidade, w.id_paciente, w.n + 1)
)
SELECT id_entidade, id_paciente, episode_no, start_date, max(dt_coleta) AS last_positive,
       count(*) AS positive_days
FROM walk
GROUP BY ALL
