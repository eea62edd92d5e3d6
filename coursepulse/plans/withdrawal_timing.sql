, reg AS (SELECT code_module, code_presentation, COUNT(*) AS n FROM registrations_t GROUP BY 1, 2),
w AS (
  SELECT code_module, code_presentation, CAST(floor(date_unregistration / 28) AS INTEGER) AS period,
         COUNT(*) AS k
  FROM registrations_t WHERE date_unregistration IS NOT NULL GROUP BY 1, 2, 3
)
SELECT w.code_module, w.code_presentation, w.period, CAST(w.k AS BIGINT) AS withdrawals,
       CAST(reg.n AS BIGINT) AS registered_learners,
       ((2000 * w.k + reg.n) // (2 * reg.n)) / 10.0 AS pct_of_registered
FROM w JOIN reg USING (code_module, code_presentation)
ORDER BY 1, 2, 3
