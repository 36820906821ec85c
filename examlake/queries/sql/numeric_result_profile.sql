-- Results by their numeric form, per hospital and exam.
-- uses: hot_exams
SELECT id_entidade, de_exame,
       count(*) FILTER (regexp_full_match(de_resultado, '[0-9]+(\.[0-9]+)?')) AS numeric_rows,
       count(*) FILTER (regexp_full_match(de_resultado, '[0-9]+,[0-9]+')) AS comma_rows,
       count(*) - numeric_rows - comma_rows AS other_rows
FROM hot_exams
GROUP BY id_entidade, de_exame
