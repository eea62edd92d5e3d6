SELECT id_student, code_module, code_presentation FROM registrations_t
WHERE date_unregistration IS NULL OR date_unregistration > 150
