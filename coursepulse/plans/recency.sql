SELECT id_student, code_module, code_presentation, MAX(activity_date) AS last_active_day,
       CAST(150 - MAX(activity_date) AS INTEGER) AS days_inactive
FROM vle_t WHERE activity_date <= 150 GROUP BY 1, 2, 3
