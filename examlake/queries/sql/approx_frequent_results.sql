-- The results of at least one accepted exam in a thousand.
-- uses: hot_exams
SELECT de_exame, de_resultado, count(*) AS estimated_rows
FROM hot_exams
GROUP BY ALL
HAVING count(*) * 1000 >= (SELECT count(*) FROM hot_exams)
