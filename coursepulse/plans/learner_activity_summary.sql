SELECT id_student, code_module, code_presentation, CAST(COUNT(*) AS BIGINT) AS interaction_rows,
       CAST(SUM(sum_click) AS BIGINT) AS total_clicks,
       CAST(COUNT(DISTINCT activity_date) AS BIGINT) AS active_days,
       MIN(activity_date) AS first_day, MAX(activity_date) AS last_day,
       CAST(COUNT(DISTINCT id_site) AS BIGINT) AS sites
FROM vle_t GROUP BY 1, 2, 3
