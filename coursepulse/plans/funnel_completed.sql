SELECT code_module, code_presentation, id_student
FROM registrations_t WHERE final_result IN ('Pass', 'Distinction')
