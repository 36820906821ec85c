-- The accepted exam rows.
-- uses: curate_exams
SELECT * EXCLUDE (zone, reject_reasons) FROM curate_exams WHERE zone = 'hot'
