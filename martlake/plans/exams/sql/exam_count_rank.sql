WITH base AS (
  SELECT s.*, st.student_name, st.gender, st.class_id, st.class_name, st.grade, st.enroll_date
  FROM (SELECT DISTINCT * FROM scores WHERE score IS NOT NULL) s
  JOIN students st ON s.student_id = st.student_id),
t AS (SELECT grade, student_id, any_value(student_name) AS student_name, count(*) AS exam_count
      FROM base GROUP BY grade, student_id)
SELECT *, CAST(rank() OVER (PARTITION BY grade ORDER BY exam_count DESC) AS INTEGER) AS rank FROM t
