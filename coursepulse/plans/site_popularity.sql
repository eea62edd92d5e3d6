, s AS (
  SELECT code_module, code_presentation, id_site, SUM(sum_click) AS clicks, COUNT(DISTINCT id_student) AS learners
  FROM vle_t GROUP BY 1, 2, 3
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY code_module, code_presentation ORDER BY clicks DESC, id_site) AS rk FROM s
)
SELECT code_module, code_presentation, CAST(rk AS INTEGER) AS rank, id_site,
       CAST(clicks AS BIGINT) AS total_clicks, CAST(learners AS BIGINT) AS learners
FROM r WHERE rk <= 10
