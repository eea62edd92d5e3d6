SELECT r.id_student, r.code_module, r.code_presentation, r.date_registration, r.date_unregistration, r.final_result
FROM registrations_t r
WHERE NOT EXISTS (SELECT 1 FROM vle_t v WHERE v.id_student = r.id_student
                  AND v.code_module = r.code_module AND v.code_presentation = r.code_presentation)
