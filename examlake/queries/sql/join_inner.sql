-- The matching patient and exam rows; the exam's shared columns win.
SELECT e.id_entidade, e.id_paciente, ic_sexo, aa_nascimento, cd_pais, cd_uf, cd_municipio,
       cd_cepreduzido, dt_coleta, de_origem, de_exame, de_analito, de_resultado, cd_unidade,
       de_valor_referencia, e.data_carga, e.delivery
FROM raw_patients p
JOIN raw_exams e
  ON p.id_entidade = e.id_entidade AND p.id_paciente IS NOT DISTINCT FROM e.id_paciente
