-- Every accepted patient row with age and accepted exams, and its route.
-- uses: hot_patients, hot_exams
SELECT id_paciente, ic_sexo, cd_pais, cd_uf, cd_municipio, cd_cepreduzido,
       coalesce(CASE WHEN regexp_full_match(aa_nascimento, '[0-9]+')
                     THEN CAST(2021 - try_cast(aa_nascimento AS BIGINT) AS VARCHAR) END,
                aa_nascimento) AS vl_idade,
       id_entidade, dt_coleta, de_origem, de_exame, de_analito, de_resultado, cd_unidade,
       de_valor_referencia, CASE cd_uf WHEN 'SP' THEN 'sp' ELSE 'other' END AS route
FROM hot_patients LEFT JOIN hot_exams USING (id_entidade, id_paciente)
