, p AS (
  SELECT a.code_module, a.code_presentation, a.assessment_type, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE s.date_submitted <= a.date_due) AS on_time,
         COUNT(*) FILTER (WHERE s.date_submitted > a.date_due) AS late,
         COUNT(*) FILTER (WHERE s.date_submitted IS NULL OR a.date_due IS NULL) AS undated,
         COUNT(*) FILTER (WHERE s.is_banked = 1) AS banked
  FROM submissions_t s JOIN assessments_t a ON a.id_assessment = s.id_assessment
  GROUP BY 1, 2, 3
)
SELECT code_module, code_presentation, assessment_type, CAST(n AS BIGINT) AS submissions,
       CAST(on_time AS BIGINT) AS on_time, CAST(late AS BIGINT) AS late, CAST(undated AS BIGINT) AS undated,
       CAST(banked AS BIGINT) AS banked, ((2000 * late + n) // (2 * n)) / 10.0 AS pct_late
FROM p
