-- Patients, tested and positive, by route, age band and sex.
-- uses: upsert_current_patients, virus_tests
SELECT if(cd_uf = 'SP', 'sp', 'other') AS route,
       CASE WHEN age BETWEEN 0 AND 119 THEN try_cast(age // 10 * 10 AS INT) END AS age_band,
       ic_sexo, count(DISTINCT (id_entidade, id_paciente)) AS patients,
       count(DISTINCT (id_entidade, id_paciente)) FILTER (positive IS NOT NULL) AS tested_patients,
       count(DISTINCT (id_entidade, id_paciente)) FILTER (positive) AS positive_patients
FROM (
    SELECT *, CASE WHEN regexp_full_match(aa_nascimento, '[0-9]+')
                   THEN 2021 - try_cast(aa_nascimento AS BIGINT) END AS age
    FROM upsert_current_patients
)
LEFT JOIN virus_tests USING (id_entidade, id_paciente)
GROUP BY ALL
