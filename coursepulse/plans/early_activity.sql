, q AS (
  SELECT id_student, code_module, code_presentation,
         CAST(SUM(sum_click) AS BIGINT) AS total_clicks,
         CAST(COUNT(DISTINCT activity_date) AS BIGINT) AS active_days
  FROM vle_t WHERE activity_date BETWEEN 0 AND 27
  GROUP BY id_student, code_module, code_presentation
)
SELECT * FROM q
