, p AS (
  SELECT s.id_assessment, COUNT(*) AS n, COUNT(s.score) AS k, SUM(s.score) AS ssum,
         COUNT(*) FILTER (WHERE s.date_submitted > a.date_due) AS late,
         COUNT(*) FILTER (WHERE s.is_banked = 1) AS banked,
         COUNT(*) FILTER (WHERE s.date_submitted IS NULL) AS undated
  FROM submissions_t s JOIN assessments_t a ON a.id_assessment = s.id_assessment
  GROUP BY 1
)
SELECT a.id_assessment, a.code_module, a.code_presentation, a.assessment_type, a.date_due,
       CAST(coalesce(p.n, 0) AS BIGINT) AS submissions, CAST(coalesce(p.k, 0) AS BIGINT) AS scored,
       CASE WHEN p.k > 0 THEN sign(p.ssum) * ((20 * CAST(abs(p.ssum) * 100 AS HUGEINT) + 100 * p.k) // (200 * p.k)) / 10.0 END AS avg_score,
       CAST(coalesce(p.late, 0) AS BIGINT) AS late, CAST(coalesce(p.banked, 0) AS BIGINT) AS banked,
       CAST(coalesce(p.undated, 0) AS BIGINT) AS undated
FROM assessments_t a LEFT JOIN p USING (id_assessment)
