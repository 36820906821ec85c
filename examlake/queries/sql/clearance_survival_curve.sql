-- The Kaplan-Meier share of cases still positive, per hospital and number of days.
-- uses: time_to_negative
WITH cases AS (
    SELECT id_entidade, first_negative,
           CAST(coalesce(first_negative, last_tested) - first_positive AS INT) AS days
    FROM time_to_negative
), steps AS (
    SELECT id_entidade, days, count(first_negative) AS cleared,
           count(*) - count(first_negative) AS censored,
           (SELECT count(*) FROM cases c WHERE c.id_entidade = s.id_entidade AND c.days >= s.days)
               AS at_risk
    FROM cases s
    GROUP BY id_entidade, days
)
SELECT *, product(1 - cleared / at_risk) OVER (PARTITION BY id_entidade ORDER BY days)
           AS still_positive
FROM steps
