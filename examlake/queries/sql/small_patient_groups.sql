-- The groups of under five patients with a visible place.
-- uses: hot_patients
SELECT ic_sexo, aa_nascimento, cd_uf, cd_municipio, cd_cepreduzido,
       count(DISTINCT (id_entidade, id_paciente)) AS patients
FROM hot_patients
WHERE cd_municipio <> 'HIDDEN' OR cd_cepreduzido IS DISTINCT FROM 'HIDDEN'
GROUP BY ALL
HAVING patients < 5
