SELECT s.id_assessment, s.id_student, a.code_module, a.code_presentation, s.date_submitted, s.score
FROM submissions_t s JOIN assessments_t a ON a.id_assessment = s.id_assessment
WHERE NOT EXISTS (SELECT 1 FROM registrations_t r WHERE r.id_student = s.id_student
                  AND r.code_module = a.code_module AND r.code_presentation = a.code_presentation)
