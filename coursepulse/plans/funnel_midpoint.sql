SELECT DISTINCT v.code_module, v.code_presentation, v.id_student
FROM vle_t v JOIN courses_t c
  ON c.code_module = v.code_module AND c.code_presentation = v.code_presentation
WHERE v.activity_date >= c.length_days // 2
