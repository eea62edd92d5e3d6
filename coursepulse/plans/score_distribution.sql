, p AS (
  SELECT a.code_module, a.code_presentation, a.assessment_type,
         CAST(least(floor(s.score / 10) * 10, 90) AS INTEGER) AS band, COUNT(*) AS n
  FROM submissions_t s JOIN assessments_t a ON a.id_assessment = s.id_assessment
  WHERE s.score IS NOT NULL GROUP BY 1, 2, 3, 4
), t AS (
  SELECT *, SUM(n) OVER (PARTITION BY code_module, code_presentation, assessment_type) AS tot FROM p
)
SELECT code_module, code_presentation, assessment_type, band, CAST(n AS BIGINT) AS submissions,
       ((2000 * n + tot) // (2 * tot)) / 10.0 AS pct_of_type
FROM t
