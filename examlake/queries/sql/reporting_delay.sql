-- Each hospital's days from collection to load.
SELECT id_entidade, dated_rows, future_rows, late_rows,
       CAST(sorted[(len(sorted) * 50 + 99) // 100] AS INT) AS median_days,
       CAST(sorted[(len(sorted) * 95 + 99) // 100] AS INT) AS p95_days
FROM (
    SELECT id_entidade, count(*) AS dated_rows, count(*) FILTER (delay < 0) AS future_rows,
           count(*) FILTER (delay > 60) AS late_rows,
           list(delay ORDER BY delay) FILTER (delay >= 0) AS sorted
    FROM (SELECT *, data_carga - dt_coleta AS delay FROM raw_exams WHERE dt_coleta IS NOT NULL)
    GROUP BY ALL
)
