, p AS (
  SELECT s.id_student, a.code_module, a.code_presentation, SUM(a.weight) AS w,
         SUM(s.score * a.weight) AS sw
  FROM submissions_t s JOIN assessments_t a ON a.id_assessment = s.id_assessment
  WHERE a.assessment_type <> 'Exam' AND a.weight IS NOT NULL AND s.score IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT id_student, code_module, code_presentation, CAST(w AS DOUBLE) AS weight_submitted,
       sign(sw) * ((20 * CAST(abs(sw) * 10000 AS HUGEINT) + 1000000) // 2000000) / 10.0 AS weighted_score
FROM p
