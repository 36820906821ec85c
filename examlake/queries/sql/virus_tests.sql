-- The dated, conclusive virus tests.
-- uses: hot_exams
SELECT id_entidade, id_paciente, dt_coleta, de_resultado = 'detectado' AS positive
FROM hot_exams
WHERE dt_coleta IS NOT NULL
  AND de_exame = 'RT-PCR'
  AND de_resultado IN ('detectado', 'não detectado')
