, regs AS (
  SELECT i.final_result, i.gender, i.region, i.highest_education, NULLIF(i.imd_band, '?') AS imd_band,
         i.age_band, i.disability
  FROM student_registration r
  JOIN student_info i
    ON i.id_student = r.id_student AND i.code_module = r.code_module
   AND i.code_presentation = r.code_presentation
), long AS (
  SELECT 'gender' AS group_column, gender AS group_value, final_result FROM regs
  UNION ALL SELECT 'region', region, final_result FROM regs
  UNION ALL SELECT 'highest_education', highest_education, final_result FROM regs
  UNION ALL SELECT 'imd_band', imd_band, final_result FROM regs
  UNION ALL SELECT 'age_band', age_band, final_result FROM regs
  UNION ALL SELECT 'disability', disability, final_result FROM regs
), agg AS (
  SELECT group_column, group_value, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE final_result IN ('Pass', 'Distinction')) AS p,
         COUNT(*) FILTER (WHERE final_result = 'Fail') AS f,
         COUNT(*) FILTER (WHERE final_result = 'Withdrawn') AS w
  FROM long GROUP BY 1, 2
)
SELECT group_column, group_value, CAST(n AS BIGINT) AS enrolments,
       ((2000 * p + n) // (2 * n)) / 10.0 AS pct_passed,
       ((2000 * f + n) // (2 * n)) / 10.0 AS pct_failed,
       ((2000 * w + n) // (2 * n)) / 10.0 AS pct_withdrawn
FROM agg
