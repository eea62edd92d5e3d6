, firsts AS (
  SELECT code_module, code_presentation, MIN(date_due) AS d
  FROM assessments_t WHERE assessment_type <> 'Exam'
  GROUP BY code_module, code_presentation HAVING MIN(date_due) IS NOT NULL
)
SELECT f.code_module, f.code_presentation, f.d AS first_due_day,
       CAST(COUNT(*) AS BIGINT) AS assessments_due
FROM firsts f JOIN assessments_t a
  ON a.code_module = f.code_module AND a.code_presentation = f.code_presentation AND a.date_due = f.d
GROUP BY f.code_module, f.code_presentation, f.d
