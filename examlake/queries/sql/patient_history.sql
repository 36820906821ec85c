-- Each version of a patient's attributes, with its period.
-- uses: hot_patients
WITH daily AS (
    SELECT *,
           [ic_sexo, aa_nascimento, cd_pais, cd_uf, cd_municipio, cd_cepreduzido] AS attributes
    FROM hot_patients
    QUALIFY row_number() OVER (
        PARTITION BY id_entidade, id_paciente, data_carga
        ORDER BY length(delivery) DESC, delivery DESC, ic_sexo DESC NULLS LAST,
                 aa_nascimento DESC NULLS LAST, cd_pais DESC NULLS LAST, cd_uf DESC NULLS LAST,
                 cd_municipio DESC NULLS LAST, cd_cepreduzido DESC NULLS LAST) = 1
), changes AS (
    SELECT *
    FROM daily
    QUALIFY attributes IS DISTINCT FROM
        lag(attributes) OVER (PARTITION BY id_entidade, id_paciente ORDER BY data_carga)
)
SELECT id_entidade, id_paciente, CAST(row_number() OVER timeline AS INT) AS version_no,
       ic_sexo, aa_nascimento, cd_pais, cd_uf, cd_municipio, cd_cepreduzido,
       data_carga AS valid_from, lead(data_carga) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY id_entidade, id_paciente ORDER BY data_carga)
