, t AS (
  SELECT id_student, code_module, code_presentation, id_site, activity_date, sum_click, COUNT(*) AS c
  FROM vle_t GROUP BY ALL
)
SELECT code_module, code_presentation, CAST(SUM(c) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_rows,
       CAST(SUM(c - 1) AS BIGINT) AS extra_copies, CAST(COUNT(*) FILTER (WHERE c > 1) AS BIGINT) AS repeated_tuples,
       CAST(SUM((c - 1) * sum_click) AS BIGINT) AS extra_clicks
FROM t GROUP BY 1, 2
