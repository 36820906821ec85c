-- The service rows as text, with empty text read back as null.
-- uses: serve_exams_per_patient
SELECT nullif(CAST(COLUMNS(* EXCLUDE (route)) AS VARCHAR), '') FROM serve_exams_per_patient
