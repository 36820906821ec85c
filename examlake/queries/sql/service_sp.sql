-- The São Paulo service table.
-- uses: serve_exams_per_patient
SELECT * EXCLUDE (route) FROM serve_exams_per_patient WHERE route = 'sp'
