-- Monthly medians next to those of the month before.
-- uses: measurements
WITH monthly AS (
    SELECT id_entidade, de_exame, de_analito, cd_unidade,
           CAST(date_trunc('month', dt_coleta) AS DATE) AS month_start,
           count(*) AS value_count, median(result_value) AS median_value
    FROM measurements
    WHERE dt_coleta IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT m.*, p.median_value AS previous_median, m.median_value / nullif(p.median_value, 0) AS ratio
FROM monthly m
JOIN monthly p
  ON m.id_entidade = p.id_entidade AND m.de_exame = p.de_exame
 AND m.de_analito IS NOT DISTINCT FROM p.de_analito
 AND m.cd_unidade IS NOT DISTINCT FROM p.cd_unidade
 AND m.month_start = p.month_start + INTERVAL 1 MONTH
