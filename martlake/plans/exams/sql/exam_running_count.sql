WITH base AS (
  SELECT s.*, st.student_name, st.gender, st.class_id, st.class_name, st.grade, st.enroll_date
  FROM (SELECT DISTINCT * FROM scores WHERE score IS NOT NULL) s
  JOIN students st ON s.student_id = st.student_id),
d AS (SELECT student_id, any_value(student_name) AS student_name, any_value(enroll_date) AS enroll_date,
             exam_date, count(*) AS exams_on_date FROM base GROUP BY student_id, exam_date)
SELECT *, CAST(sum(exams_on_date) OVER (PARTITION BY student_id ORDER BY exam_date) AS BIGINT) AS running_count FROM d
