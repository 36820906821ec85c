-- The accepted exams whose whole result is a number.
-- uses: hot_exams
SELECT *, try_cast(replace(de_resultado, ',', '.') AS DOUBLE) AS result_value
FROM hot_exams
WHERE regexp_full_match(de_resultado, '-?[0-9]+([.,][0-9]+)?')
