, p AS (
  SELECT s.id_student, a.code_module, a.code_presentation, SUM(s.score) AS ssum, COUNT(s.score) AS n
  FROM submissions_t s JOIN assessments_t a ON a.id_assessment = s.id_assessment
  WHERE s.date_submitted <= 150 GROUP BY 1, 2, 3
)
SELECT id_student, code_module, code_presentation,
       CASE WHEN n > 0 THEN sign(ssum) * ((20 * CAST(abs(ssum) * 100 AS HUGEINT) + 100 * n) // (200 * n)) / 10.0 END AS avg_score
FROM p
