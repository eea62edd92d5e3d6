, regs AS (
  SELECT r.id_student, r.code_module, r.code_presentation,
         i.gender, i.region, i.highest_education, NULLIF(i.imd_band, '?') AS imd_band,
         i.age_band, i.disability
  FROM student_registration r
  JOIN student_info i
    ON i.id_student = r.id_student AND i.code_module = r.code_module
   AND i.code_presentation = r.code_presentation
), active AS (
  SELECT DISTINCT id_student, code_module, code_presentation
  FROM vle_t WHERE activity_date BETWEEN 0 AND 27
), flagged AS (
  SELECT g.*, a.id_student IS NOT NULL AS engaged
  FROM regs g LEFT JOIN active a
    ON a.id_student = g.id_student AND a.code_module = g.code_module
   AND a.code_presentation = g.code_presentation
), long AS (
  SELECT 'gender' AS group_column, gender AS group_value, engaged FROM flagged
  UNION ALL SELECT 'region', region, engaged FROM flagged
  UNION ALL SELECT 'highest_education', highest_education, engaged FROM flagged
  UNION ALL SELECT 'imd_band', imd_band, engaged FROM flagged
  UNION ALL SELECT 'age_band', age_band, engaged FROM flagged
  UNION ALL SELECT 'disability', disability, engaged FROM flagged
), agg AS (
  SELECT group_column, group_value, COUNT(*) AS n, COUNT(*) FILTER (WHERE engaged) AS e
  FROM long GROUP BY group_column, group_value
)
SELECT group_column, group_value, CAST(n AS BIGINT) AS registered, CAST(e AS BIGINT) AS engaged,
       ((2000 * e + n) // (2 * n)) / 10.0 AS pct_engaged
FROM agg ORDER BY group_column, group_value
