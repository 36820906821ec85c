-- The due months in which a hospital's patients or exams did not come.
WITH loads AS (
    SELECT *, CAST(date_trunc('month', data_carga) AS DATE) AS load_month
    FROM (
        SELECT id_entidade, data_carga, 'patients' AS side FROM raw_patients
        UNION
        SELECT id_entidade, data_carga, 'exams' FROM raw_exams
    )
), due AS (
    SELECT id_entidade,
           CAST(unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS DATE)
               AS month_start
    FROM (
        SELECT id_entidade, min(load_month) AS first_month,
               (SELECT max(load_month) FROM loads) AS last_month
        FROM loads
        GROUP BY id_entidade
    )
)
SELECT id_entidade, month_start,
       bool_or(load_month = month_start AND side = 'patients') AS has_patients,
       bool_or(load_month = month_start AND side = 'exams') AS has_exams,
       max(data_carga) FILTER (data_carga < month_start) AS previous_load
FROM due JOIN loads USING (id_entidade)
GROUP BY id_entidade, month_start
HAVING NOT (has_patients AND has_exams)
