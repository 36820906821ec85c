-- The raw rows of the unzipped patient files.
-- uses: parsed_patient_lines
SELECT fields[1] AS id_paciente, fields[2] AS ic_sexo, fields[3] AS aa_nascimento,
       fields[7] AS cd_pais, fields[4] AS cd_uf, fields[5] AS cd_municipio,
       fields[6] AS cd_cepreduzido, DATE '2021-06-12' AS data_carga, id_entidade, delivery
FROM parsed_patient_lines
WHERE reason IS NULL
