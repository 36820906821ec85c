-- Each antibody day with the latest positive test up to it.
-- uses: hot_exams, virus_tests
SELECT a.*, p.dt_coleta AS last_positive,
       CAST(a.dt_coleta - p.dt_coleta AS INT) AS days_since_positive
FROM (
    SELECT id_entidade, id_paciente, dt_coleta, bool_or(de_resultado = 'reagente') AS reactive
    FROM hot_exams
    WHERE dt_coleta IS NOT NULL
      AND lower(de_analito) = 'igg'
      AND de_resultado IN ('reagente', 'não reagente')
    GROUP BY ALL
) a
ASOF LEFT JOIN (SELECT * FROM virus_tests WHERE positive) p
  ON a.id_entidade = p.id_entidade AND a.id_paciente = p.id_paciente AND a.dt_coleta >= p.dt_coleta
