WITH base AS (
  SELECT s.*, st.student_name, st.gender, st.class_id, st.class_name, st.grade, st.enroll_date
  FROM (SELECT DISTINCT * FROM scores WHERE score IS NOT NULL) s
  JOIN students st ON s.student_id = st.student_id),
t AS (SELECT class_name, student_name, CAST(sum(score) AS DECIMAL(15,2)) AS total_score FROM base GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (ORDER BY total_score DESC) AS INTEGER) AS rank FROM t)
SELECT * FROM r ORDER BY total_score DESC, class_name, student_name LIMIT 3
