-- Each analyte's values on days with a positive virus test against days with only negative ones.
-- uses: measurements, virus_tests
WITH sided AS (
    SELECT DISTINCT id_entidade, id_paciente, dt_coleta, result_value + 0 AS number, positive,
           {de_exame: de_exame, de_analito: de_analito, cd_unidade: cd_unidade} AS measure
    FROM measurements
    JOIN (
        SELECT id_entidade, id_paciente, dt_coleta, bool_or(positive) AS positive
        FROM virus_tests GROUP BY ALL
    ) USING (id_entidade, id_paciente, dt_coleta)
), pairs AS (
    SELECT one.measure, avg((sign(one.number - other.number) + 1) / 2) AS share_higher
    FROM sided AS one JOIN sided AS other ON one.measure IS NOT DISTINCT FROM other.measure
    WHERE one.positive AND NOT other.positive
    GROUP BY ALL
)
SELECT sided.measure.de_exame, sided.measure.de_analito, sided.measure.cd_unidade,
       count(*) FILTER (positive) AS positive_values,
       count(*) FILTER (NOT positive) AS negative_values,
       median(number) FILTER (positive) AS positive_median,
       median(number) FILTER (NOT positive) AS negative_median,
       share_higher
FROM sided JOIN pairs ON sided.measure IS NOT DISTINCT FROM pairs.measure
GROUP BY ALL
