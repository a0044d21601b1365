WITH base AS (
  SELECT s.*, st.student_name, st.gender, st.class_id, st.class_name, st.grade, st.enroll_date
  FROM (SELECT DISTINCT * FROM scores WHERE score IS NOT NULL) s
  JOIN students st ON s.student_id = st.student_id),
t AS (SELECT class_id, any_value(class_name) AS class_name, subject, student_id,
             any_value(student_name) AS student_name, CAST(sum(score) AS DECIMAL(15,2)) AS total_score
      FROM base GROUP BY class_id, subject, student_id)
SELECT *, CAST(rank() OVER (PARTITION BY class_id, subject ORDER BY total_score DESC) AS INTEGER) AS rank FROM t
