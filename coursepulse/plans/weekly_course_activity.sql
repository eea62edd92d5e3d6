, w AS (
  SELECT v.code_module, v.code_presentation, CAST(floor(v.activity_date / 7) AS INTEGER) AS week,
         SUM(v.sum_click) AS clicks, COUNT(DISTINCT v.id_student) AS learners,
         COUNT(DISTINCT CASE WHEN r.id_student IS NOT NULL THEN v.id_student END) AS reg_learners
  FROM vle_t v LEFT JOIN registrations_t r
    ON r.id_student = v.id_student AND r.code_module = v.code_module
   AND r.code_presentation = v.code_presentation
  GROUP BY 1, 2, 3
), reg AS (SELECT code_module, code_presentation, COUNT(*) AS n FROM registrations_t GROUP BY 1, 2)
SELECT w.code_module, w.code_presentation, w.week, CAST(w.clicks AS BIGINT) AS total_clicks,
       CAST(w.learners AS BIGINT) AS active_learners,
       CAST(w.reg_learners AS BIGINT) AS registered_active_learners,
       CAST(coalesce(reg.n, 0) AS BIGINT) AS registered_learners,
       CASE WHEN reg.n > 0 THEN ((2000 * w.reg_learners + reg.n) // (2 * reg.n)) / 10.0 END AS pct_registered_active
FROM w LEFT JOIN reg USING (code_module, code_presentation)
