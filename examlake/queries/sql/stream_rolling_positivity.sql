-- Distinct tests and positives in the seven days up to each day, per hospital.
-- uses: virus_tests
SELECT id_entidade, dt_coleta + CAST(later AS INT) AS window_end, count(*) AS tests,
       count(*) FILTER (positive) AS positives, positives / tests AS positivity
FROM (SELECT *, unnest(range(7)) AS later FROM (SELECT DISTINCT * FROM virus_tests))
GROUP BY id_entidade, window_end
