SELECT v.code_module, v.code_presentation, CAST(COUNT(*) AS BIGINT) AS registered_rows,
       CAST(COUNT(*) FILTER (WHERE v.activity_date < r.date_registration) AS BIGINT) AS before_registration,
       CAST(COUNT(*) FILTER (WHERE v.activity_date > r.date_unregistration) AS BIGINT) AS after_withdrawal,
       CAST(COUNT(*) FILTER (WHERE v.activity_date > c.length_days) AS BIGINT) AS after_run_end,
       CAST(COUNT(*) FILTER (WHERE v.activity_date < 0) AS BIGINT) AS before_start
FROM vle_t v
JOIN registrations_t r ON r.id_student = v.id_student AND r.code_module = v.code_module
 AND r.code_presentation = v.code_presentation
LEFT JOIN courses_t c ON c.code_module = v.code_module AND c.code_presentation = v.code_presentation
GROUP BY 1, 2
