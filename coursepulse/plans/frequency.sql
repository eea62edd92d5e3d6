SELECT id_student, code_module, code_presentation,
       CAST(COUNT(DISTINCT activity_date) FILTER (WHERE activity_date > 122) AS BIGINT) AS active_days_last_28,
       ((20 * COUNT(DISTINCT activity_date) * 28 + 150) // 300) / 10.0 AS baseline_days_per_28
FROM vle_t WHERE activity_date BETWEEN 0 AND 150 GROUP BY 1, 2, 3
