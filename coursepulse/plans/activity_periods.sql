SELECT DISTINCT id_student, code_module, code_presentation,
       CAST(floor(activity_date / 28) AS INTEGER) AS period
FROM vle_t WHERE activity_date >= 0
