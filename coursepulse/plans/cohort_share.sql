, c AS (
  SELECT CASE WHEN date_registration < -28 THEN '1. Early (>4wk before)'
              WHEN date_registration < 0 THEN '2. Standard (0-4wk before)'
              ELSE '3. Late (after start)' END AS cohort
  FROM registrations_t WHERE date_registration IS NOT NULL
), agg AS (SELECT cohort, COUNT(*) AS n FROM c GROUP BY cohort)
SELECT cohort, CAST(n AS BIGINT) AS enrolments,
       ((2000 * n + t) // (2 * t)) / 10.0 AS pct_of_enrolments
FROM agg, (SELECT SUM(n) AS t FROM agg) ORDER BY cohort
