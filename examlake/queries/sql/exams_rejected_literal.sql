-- The rejected exams that have a result.
-- uses: curate_exams
SELECT * EXCLUDE (zone, reject_reasons)
FROM curate_exams
WHERE zone = 'rejected' AND de_resultado <> ''
