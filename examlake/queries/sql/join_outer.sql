-- All patient and exam rows, matched or not; the exam's shared columns win.
SELECT coalesce(e.id_entidade, p.id_entidade) AS id_entidade,
       coalesce(e.id_paciente, p.id_paciente) AS id_paciente,
       ic_sexo, aa_nascimento, cd_pais, cd_uf, cd_municipio, cd_cepreduzido, dt_coleta, de_origem,
       de_exame, de_analito, de_resultado, cd_unidade, de_valor_referencia,
       coalesce(e.data_carga, p.data_carga) AS data_carga,
       coalesce(e.delivery, p.delivery) AS delivery
FROM raw_patients p
FULL JOIN raw_exams e
  ON p.id_entidade = e.id_entidade AND p.id_paciente IS NOT DISTINCT FROM e.id_paciente
