-- Every exam row with its patient rows; the patient's shared columns win.
SELECT e.id_entidade, e.id_paciente, ic_sexo, aa_nascimento, cd_pais, cd_uf, cd_municipio,
       cd_cepreduzido, dt_coleta, de_origem, de_exame, de_analito, de_resultado, cd_unidade,
       de_valor_referencia, coalesce(p.data_carga, e.data_carga) AS data_carga,
       coalesce(p.delivery, e.delivery) AS delivery
FROM raw_patients p
RIGHT JOIN raw_exams e
  ON p.id_entidade = e.id_entidade AND p.id_paciente IS NOT DISTINCT FROM e.id_paciente
