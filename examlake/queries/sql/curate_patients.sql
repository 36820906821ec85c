-- Every raw patient with withheld places hidden, its zone and its reasons.
SELECT * EXCLUDE (reject_reasons),
       CASE WHEN len(reject_reasons) = 0 THEN 'hot' ELSE 'rejected' END AS zone,
       reject_reasons
FROM (
    SELECT * REPLACE (
               CASE cd_municipio WHEN 'MMMM' THEN 'HIDDEN' ELSE cd_municipio END AS cd_municipio,
               CASE cd_cepreduzido WHEN 'CCCC' THEN 'HIDDEN' ELSE cd_cepreduzido END
                   AS cd_cepreduzido),
           list_filter([
               CASE WHEN coalesce(id_paciente, '') = '' THEN 'id_paciente' END,
               CASE WHEN aa_nascimento = '' THEN 'aa_nascimento' END,
               CASE WHEN coalesce(cd_municipio, '') = '' THEN 'cd_municipio' END,
               CASE WHEN coalesce(cd_pais, '') = '' THEN 'cd_pais' END
           ], lambda reason: reason IS NOT NULL) AS reject_reasons
    FROM raw_patients
)
