-- Once both streams have caught up, the service tables are those of a full rebuild.
-- uses: serve_exams_per_patient
SELECT * FROM serve_exams_per_patient
