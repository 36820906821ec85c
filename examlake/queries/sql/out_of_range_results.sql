-- The numeric results that their own range does not allow.
-- uses: measurements
WITH ranges AS (
    SELECT *,
           trim(regexp_replace(lower(replace(de_valor_referencia, ',', '.')),
                               '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g'), ' ') AS range_text,
           regexp_replace(range_text, '-?[0-9]+(\.[0-9]+)?', 'N', 'g') AS form,
           string_split(range_text, ' ') AS words
    FROM measurements
)
SELECT id_entidade, id_paciente, dt_coleta, de_exame, de_analito, cd_unidade, result_value,
       try_cast(CASE form WHEN 'N a N' THEN words[1] WHEN '> N' THEN words[2] END AS DOUBLE)
           AS range_low,
       try_cast(CASE WHEN form IN ('N a N', 'até N', '< N') THEN words[-1] END AS DOUBLE)
           AS range_high,
       CASE WHEN result_value < range_low OR form = '> N' AND result_value = range_low THEN 'low'
            WHEN result_value > range_high OR form = '< N' AND result_value = range_high THEN 'high'
       END AS flag
FROM ranges
WHERE flag IS NOT NULL
