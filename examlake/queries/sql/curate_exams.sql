-- Every raw exam with its result normalised, its zone and its reasons.
SELECT * EXCLUDE (reject_reasons),
       CASE WHEN len(reject_reasons) = 0 THEN 'hot' ELSE 'rejected' END AS zone,
       reject_reasons
FROM (
    SELECT *,
           list_filter([
               CASE WHEN coalesce(id_paciente, '') = '' THEN 'id_paciente' END,
               CASE WHEN coalesce(de_origem, '') = '' THEN 'de_origem' END,
               CASE WHEN coalesce(de_exame, '') = '' THEN 'de_exame' END,
               CASE WHEN coalesce(de_resultado, '') = '' THEN 'de_resultado' END
           ], lambda reason: reason IS NOT NULL) AS reject_reasons
    FROM (
        SELECT * REPLACE (
            trim(regexp_replace(lower(de_resultado), '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g'), ' ')
                AS de_resultado)
        FROM raw_exams
    )
)
