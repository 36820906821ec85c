-- Every patient row with its exam rows; the exam's shared columns win.
SELECT p.id_entidade, p.id_paciente, ic_sexo, aa_nascimento, cd_pais, cd_uf, cd_municipio,
       cd_cepreduzido, dt_coleta, de_origem, de_exame, de_analito, de_resultado, cd_unidade,
       de_valor_referencia, coalesce(e.data_carga, p.data_carga) AS data_carga,
       coalesce(e.delivery, p.delivery) AS delivery
FROM raw_patients p
LEFT JOIN raw_exams e
  ON p.id_entidade = e.id_entidade AND p.id_paciente IS NOT DISTINCT FROM e.id_paciente
