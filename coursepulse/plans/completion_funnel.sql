, firsts AS (
  SELECT code_module, code_presentation, MIN(date_due) AS d
  FROM assessments_t WHERE assessment_type <> 'Exam'
  GROUP BY code_module, code_presentation
), s1 AS (
  SELECT code_module, code_presentation, COUNT(*) AS n FROM registrations_t GROUP BY 1, 2
), s2 AS (
  SELECT code_module, code_presentation, COUNT(*) AS n FROM (
    SELECT r.code_module, r.code_presentation, r.id_student FROM registrations_t r
    WHERE EXISTS (SELECT 1 FROM vle_t v WHERE v.id_student = r.id_student
                  AND v.code_module = r.code_module AND v.code_presentation = r.code_presentation)
  ) GROUP BY 1, 2
), s3 AS (
  SELECT code_module, code_presentation, COUNT(*) AS n FROM (
    SELECT DISTINCT a.code_module, a.code_presentation, s.id_student
    FROM submissions_t s JOIN assessments_t a ON a.id_assessment = s.id_assessment
    JOIN firsts f ON f.code_module = a.code_module AND f.code_presentation = a.code_presentation
    WHERE a.date_due = f.d
  ) GROUP BY 1, 2
), s4 AS (
  SELECT code_module, code_presentation, COUNT(*) AS n FROM (
    SELECT DISTINCT v.code_module, v.code_presentation, v.id_student
    FROM vle_t v JOIN courses_t c
      ON c.code_module = v.code_module AND c.code_presentation = v.code_presentation
    WHERE v.activity_date >= c.length_days // 2
  ) GROUP BY 1, 2
), s5 AS (
  SELECT code_module, code_presentation, COUNT(*) AS n FROM registrations_t
  WHERE final_result IN ('Pass', 'Distinction') GROUP BY 1, 2
), stages AS (
  SELECT s1.code_module, s1.code_presentation, s1.n AS reg, st.ord, st.stage,
         CASE st.ord WHEN 1 THEN s1.n WHEN 2 THEN coalesce(s2.n, 0) WHEN 3 THEN coalesce(s3.n, 0)
                     WHEN 4 THEN coalesce(s4.n, 0) ELSE coalesce(s5.n, 0) END AS learners
  FROM s1
  LEFT JOIN s2 USING (code_module, code_presentation)
  LEFT JOIN s3 USING (code_module, code_presentation)
  LEFT JOIN s4 USING (code_module, code_presentation)
  LEFT JOIN s5 USING (code_module, code_presentation)
  CROSS JOIN (VALUES (1, 'Registered'), (2, 'Engaged (clicked at least once)'),
                     (3, 'Submitted first assessment'), (4, 'Active past midpoint'),
                     (5, 'Completed (Pass/Distinction)')) st(ord, stage)
), lagged AS (
  SELECT *, LAG(learners) OVER (PARTITION BY code_module, code_presentation ORDER BY ord) AS prev
  FROM stages
)
SELECT stage, CAST(learners AS BIGINT) AS learners,
       ((2000 * learners + reg) // (2 * reg)) / 10.0 AS pct_of_registered,
       CASE WHEN prev > 0 THEN sign(learners - prev) *
            ((2000 * abs(learners - prev) + prev) // (2 * prev)) / 10.0 END AS drop_from_prev_pct
FROM lagged WHERE code_module = 'DDD' AND code_presentation = '2013J' ORDER BY ord
