, firsts AS (
  SELECT code_module, code_presentation, MIN(date_due) AS d
  FROM assessments_t WHERE assessment_type <> 'Exam'
  GROUP BY code_module, code_presentation
)
SELECT DISTINCT a.code_module, a.code_presentation, s.id_student
FROM submissions_t s
JOIN assessments_t a ON a.id_assessment = s.id_assessment
JOIN firsts f ON f.code_module = a.code_module AND f.code_presentation = a.code_presentation
WHERE a.date_due = f.d
