-- Each patient's latest record.
-- uses: hot_patients
SELECT *, min(data_carga) OVER (PARTITION BY id_entidade, id_paciente) AS first_loaded
FROM hot_patients
QUALIFY row_number() OVER (
    PARTITION BY id_entidade, id_paciente
    ORDER BY data_carga DESC, length(delivery) DESC, delivery DESC, ic_sexo DESC NULLS LAST,
             aa_nascimento DESC NULLS LAST, cd_pais DESC NULLS LAST, cd_uf DESC NULLS LAST,
             cd_municipio DESC NULLS LAST, cd_cepreduzido DESC NULLS LAST) = 1
