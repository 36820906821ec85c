-- Missing, withheld, distinct and most common values per hospital and patient field.
WITH counted AS (
    SELECT id_entidade, field_name, value, count(*) AS copies
    FROM raw_patients UNPIVOT INCLUDE NULLS (value FOR field_name IN (
        id_paciente, ic_sexo, aa_nascimento, cd_pais, cd_uf, cd_municipio, cd_cepreduzido))
    GROUP BY ALL
)
SELECT id_entidade, field_name, CAST(sum(copies) AS BIGINT) AS row_count,
       CAST(sum(if(value IS NULL, copies, 0)) AS BIGINT) AS null_rows,
       CAST(sum(if(value = '', copies, 0)) AS BIGINT) AS empty_rows,
       CAST(sum(if(field_name = 'cd_municipio' AND value = 'MMMM'
                   OR field_name = 'cd_cepreduzido' AND value = 'CCCC', copies, 0)) AS BIGINT)
           AS hidden_rows,
       count(*) FILTER (value <> '') AS distinct_values,
       first(value ORDER BY copies DESC, value) FILTER (value <> '') AS top_value
FROM counted
GROUP BY ALL
