-- Each current patient's traits, with the postcode, then the municipality, of small groups hidden.
-- uses: upsert_current_patients
SELECT ic_sexo, aa_nascimento, cd_uf,
    if(count(*) OVER (PARTITION BY ic_sexo, aa_nascimento, cd_uf, cd_municipio, cd_cepreduzido) < 5,
       'HIDDEN', cd_municipio) AS cd_municipio,
    cd_cepreduzido
FROM (
    SELECT * REPLACE (if(count(*) OVER alike < 5, 'HIDDEN', cd_cepreduzido) AS cd_cepreduzido)
    FROM upsert_current_patients
    WINDOW alike AS (PARTITION BY ic_sexo, aa_nascimento, cd_uf, cd_municipio, cd_cepreduzido)
)
