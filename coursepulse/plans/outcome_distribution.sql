, c AS (SELECT final_result, COUNT(*) AS n FROM registrations_t GROUP BY 1)
SELECT final_result, CAST(n AS BIGINT) AS enrolments, ((2000 * n + t) // (2 * t)) / 10.0 AS pct_of_enrolments
FROM c, (SELECT SUM(n) AS t FROM c)
