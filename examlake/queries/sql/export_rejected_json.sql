-- The rejected exams with their reasons.
-- uses: curate_exams
SELECT * EXCLUDE (zone) FROM curate_exams WHERE zone = 'rejected'
