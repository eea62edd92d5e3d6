, reg AS (
  SELECT code_module, code_presentation, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE date_unregistration IS NOT NULL) AS wd,
         COUNT(*) FILTER (WHERE final_result IN ('Pass', 'Distinction')) AS ok
  FROM registrations_t GROUP BY 1, 2
), clk AS (
  SELECT code_module, code_presentation, COUNT(*) AS r, SUM(sum_click) AS c FROM vle_t GROUP BY 1, 2
), asm AS (SELECT code_module, code_presentation, COUNT(*) AS k FROM assessments_t GROUP BY 1, 2),
sub AS (
  SELECT a.code_module, a.code_presentation, COUNT(*) AS m, SUM(s.score) AS ssum, COUNT(s.score) AS sc
  FROM submissions_t s JOIN assessments_t a ON a.id_assessment = s.id_assessment GROUP BY 1, 2
)
SELECT c.code_module, c.code_presentation, c.length_days,
       CAST(coalesce(reg.n, 0) AS BIGINT) AS registered, CAST(coalesce(reg.wd, 0) AS BIGINT) AS withdrawn_with_day,
       CASE WHEN reg.n > 0 THEN ((2000 * reg.ok + reg.n) // (2 * reg.n)) / 10.0 END AS pct_completed,
       CAST(coalesce(clk.r, 0) AS BIGINT) AS interaction_rows, CAST(coalesce(clk.c, 0) AS BIGINT) AS total_clicks,
       CAST(coalesce(asm.k, 0) AS BIGINT) AS assessments, CAST(coalesce(sub.m, 0) AS BIGINT) AS submissions,
       CASE WHEN sub.sc > 0 THEN sign(sub.ssum) * ((20 * CAST(abs(sub.ssum) * 100 AS HUGEINT) + 100 * sub.sc) // (200 * sub.sc)) / 10.0 END AS avg_score
FROM courses_t c
LEFT JOIN reg USING (code_module, code_presentation) LEFT JOIN clk USING (code_module, code_presentation)
LEFT JOIN asm USING (code_module, code_presentation) LEFT JOIN sub USING (code_module, code_presentation)
