, rows_per AS (SELECT id_student, COUNT(*) AS n FROM student_info GROUP BY 1),
long AS (
  SELECT id_student, 'gender' AS column_name, gender AS v FROM student_info
  UNION ALL SELECT id_student, 'region', region FROM student_info
  UNION ALL SELECT id_student, 'highest_education', highest_education FROM student_info
  UNION ALL SELECT id_student, 'imd_band', imd_band FROM student_info
  UNION ALL SELECT id_student, 'age_band', age_band FROM student_info
  UNION ALL SELECT id_student, 'disability', disability FROM student_info
), c AS (
  SELECT id_student, column_name, COUNT(DISTINCT v) AS k FROM long GROUP BY 1, 2 HAVING COUNT(DISTINCT v) > 1
)
SELECT c.id_student, c.column_name, CAST(c.k AS BIGINT) AS "values", CAST(r.n AS BIGINT) AS info_rows
FROM c JOIN rows_per r USING (id_student)
