-- What an all-or-nothing load does with each unzipped delivery.
-- uses: parsed_patient_lines, parsed_exam_lines
WITH lines AS (
    SELECT replace(file_name, 'Pacientes', '*') AS delivery_name, 'patients' AS side, fields, reason
    FROM patient_lines LEFT JOIN parsed_patient_lines USING (file_name, line_no)
    UNION ALL
    SELECT replace(file_name, 'Exames', '*'), 'exams', fields, reason
    FROM exam_lines LEFT JOIN parsed_exam_lines USING (file_name, line_no)
)
SELECT delivery_name,
       CASE WHEN count(DISTINCT side) < 2 THEN 'incomplete'
            WHEN count(reason) > 0 THEN 'failed'
            ELSE 'loaded' END AS status,
       count(reason) AS malformed_count,
       if(status = 'loaded', count(fields) FILTER (side = 'patients'), 0) AS patient_rows,
       if(status = 'loaded', count(fields) FILTER (side = 'exams'), 0) AS exam_rows
FROM lines
GROUP BY delivery_name
