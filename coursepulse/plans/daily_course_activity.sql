SELECT code_module, code_presentation, activity_date, CAST(COUNT(*) AS BIGINT) AS interaction_rows,
       CAST(SUM(sum_click) AS BIGINT) AS total_clicks,
       CAST(COUNT(DISTINCT id_student) AS BIGINT) AS active_learners
FROM vle_t GROUP BY 1, 2, 3
