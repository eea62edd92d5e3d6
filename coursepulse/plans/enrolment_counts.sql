SELECT code_module, code_presentation, CAST(COUNT(*) AS BIGINT) AS registered_learners
FROM registrations_t GROUP BY code_module, code_presentation
