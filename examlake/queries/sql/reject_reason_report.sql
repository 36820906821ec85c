-- The failing rows of each delivery by reason.
-- uses: curate_patients, curate_exams
WITH curated AS (
    SELECT 'patients' AS table_name, id_entidade, delivery, reject_reasons FROM curate_patients
    UNION ALL
    SELECT 'exams', id_entidade, delivery, reject_reasons FROM curate_exams
), totals AS (
    SELECT table_name, id_entidade, delivery,
           count(*) FILTER (len(reject_reasons) > 0) AS rejected_rows, count(*) AS delivery_rows
    FROM curated
    GROUP BY ALL
), failures AS (
    SELECT table_name, id_entidade, delivery, reason, count(*) AS failing_rows
    FROM (SELECT *, unnest(reject_reasons) AS reason FROM curated)
    GROUP BY ALL
)
SELECT *, failing_rows / delivery_rows AS failing_share
FROM failures JOIN totals USING (table_name, id_entidade, delivery)
