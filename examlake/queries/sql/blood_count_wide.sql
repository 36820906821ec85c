-- The mean of each blood analyte per patient and day.
-- uses: measurements
SELECT id_entidade, id_paciente, dt_coleta,
       avg(result_value) FILTER (analyte = 'hemoglobina') AS hemoglobina,
       avg(result_value) FILTER (analyte = 'hematocrito') AS hematocrito,
       avg(result_value) FILTER (analyte = 'leucocitos') AS leucocitos,
       avg(result_value) FILTER (analyte = 'neutrofilos') AS neutrofilos,
       avg(result_value) FILTER (analyte = 'linfocitos') AS linfocitos,
       avg(result_value) FILTER (analyte = 'monocitos') AS monocitos,
       avg(result_value) FILTER (analyte = 'eosinofilos') AS eosinofilos,
       avg(result_value) FILTER (analyte = 'plaquetas') AS plaquetas
FROM (SELECT *, strip_accents(lower(de_analito)) AS analyte FROM measurements)
WHERE dt_coleta IS NOT NULL AND de_exame = 'Hemograma'
GROUP BY id_entidade, id_paciente, dt_coleta
HAVING coalesce(hemoglobina, hematocrito, leucocitos, neutrofilos, linfocitos, monocitos,
                eosinofilos, plaquetas) IS NOT NULL
