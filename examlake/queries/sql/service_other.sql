-- The service table of all other states.
-- uses: serve_exams_per_patient
SELECT * EXCLUDE (route) FROM serve_exams_per_patient WHERE route = 'other'
