, stray AS (
  SELECT v.* FROM vle_t v
  WHERE NOT EXISTS (SELECT 1 FROM registrations_t r WHERE r.id_student = v.id_student
                    AND r.code_module = v.code_module AND r.code_presentation = v.code_presentation)
)
SELECT code_module, code_presentation, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT id_student) AS BIGINT) AS learners, CAST(SUM(sum_click) AS BIGINT) AS clicks,
       CAST(COUNT(DISTINCT CASE WHEN id_student NOT IN (SELECT id_student FROM student_info) THEN id_student END) AS BIGINT) AS unknown_learners
FROM stray GROUP BY 1, 2
