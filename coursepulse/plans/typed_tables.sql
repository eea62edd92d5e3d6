-- Typed views of the raw extract, shared by the reference queries in this folder.
-- Each reference query continues this WITH list with its own steps.
WITH
courses_t AS (
  SELECT code_module, code_presentation, CAST(length_days AS INTEGER) AS length_days FROM courses
),
registrations_t AS (
  SELECT r.id_student, r.code_module, r.code_presentation,
         CAST(NULLIF(r.date_registration, '?') AS INTEGER) AS date_registration,
         CAST(NULLIF(r.date_unregistration, '?') AS INTEGER) AS date_unregistration,
         i.final_result
  FROM student_registration r
  JOIN student_info i
    ON i.id_student = r.id_student AND i.code_module = r.code_module
   AND i.code_presentation = r.code_presentation
),
assessments_t AS (
  SELECT id_assessment, code_module, code_presentation, assessment_type,
         CAST(NULLIF(date_due, '?') AS INTEGER) AS date_due,
         CAST(NULLIF(weight, '?') AS DECIMAL(5,2)) AS weight
  FROM assessment_raw
),
submissions_t AS (
  SELECT id_assessment, id_student,
         CAST(NULLIF(date_submitted, '?') AS INTEGER) AS date_submitted,
         CAST(is_banked AS INTEGER) AS is_banked,
         CAST(NULLIF(score, '?') AS DECIMAL(5,2)) AS score
  FROM student_assessment
),
vle_t AS (
  SELECT id_student, code_module, code_presentation, id_site, activity_date, sum_click
  FROM student_vle
)
