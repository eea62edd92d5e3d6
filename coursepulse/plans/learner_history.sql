SELECT id_student, CAST(COUNT(*) AS BIGINT) AS enrolments,
       list(code_module || ' ' || code_presentation ORDER BY code_presentation, code_module) AS runs,
       list(final_result ORDER BY code_presentation, code_module) AS results,
       CAST(COUNT(DISTINCT code_module) AS BIGINT) AS modules,
       CAST(COUNT(*) FILTER (WHERE final_result IN ('Pass', 'Distinction')) AS BIGINT) AS completed
FROM registrations_t GROUP BY 1
