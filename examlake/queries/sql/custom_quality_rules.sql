-- The exams that fail a standard rule or a plausibility rule.
-- uses: curate_exams
SELECT *
FROM (
    SELECT * EXCLUDE (zone) REPLACE (
        reject_reasons || list_filter([
            CASE WHEN dt_coleta IS NULL THEN 'undated' END,
            CASE WHEN dt_coleta > data_carga THEN 'after_load' END,
            CASE WHEN dt_coleta < DATE '2020-01-01' THEN 'too_early' END,
            CASE WHEN coalesce(de_analito, '') = '' THEN 'no_analyte' END
        ], lambda reason: reason IS NOT NULL) AS reject_reasons)
    FROM curate_exams
)
WHERE len(reject_reasons) > 0
