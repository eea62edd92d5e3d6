, d AS (SELECT DISTINCT id_student, code_module, code_presentation, activity_date FROM vle_t),
g AS (
  SELECT *, activity_date - LAG(activity_date) OVER w - 1 AS gap,
         activity_date - ROW_NUMBER() OVER w AS island
  FROM d WINDOW w AS (PARTITION BY id_student, code_module, code_presentation ORDER BY activity_date)
), isl AS (
  SELECT id_student, code_module, code_presentation, island, COUNT(*) AS len FROM g GROUP BY 1, 2, 3, 4
), gaps AS (
  SELECT id_student, code_module, code_presentation, MAX(gap) AS mg, COUNT(*) AS days FROM g GROUP BY 1, 2, 3
)
SELECT i.id_student, i.code_module, i.code_presentation, CAST(MAX(gp.days) AS BIGINT) AS active_days,
       CAST(COUNT(*) AS BIGINT) AS streaks, CAST(MAX(i.len) AS INTEGER) AS longest_streak,
       CAST(coalesce(MAX(gp.mg), 0) AS INTEGER) AS longest_gap
FROM isl i JOIN gaps gp USING (id_student, code_module, code_presentation)
GROUP BY 1, 2, 3
