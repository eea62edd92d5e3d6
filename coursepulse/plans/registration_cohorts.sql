SELECT id_student, code_module, code_presentation,
       CASE WHEN date_registration < -28 THEN '1. Early (>4wk before)'
            WHEN date_registration < 0 THEN '2. Standard (0-4wk before)'
            ELSE '3. Late (after start)' END AS cohort
FROM registrations_t WHERE date_registration IS NOT NULL
