SELECT r.code_module, r.code_presentation, r.id_student
FROM registrations_t r
WHERE EXISTS (SELECT 1 FROM vle_t v WHERE v.id_student = r.id_student
              AND v.code_module = r.code_module AND v.code_presentation = r.code_presentation)
