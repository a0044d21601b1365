WITH base AS (
  SELECT s.*, st.student_name, st.gender, st.class_id, st.class_name, st.grade, st.enroll_date
  FROM (SELECT DISTINCT * FROM scores WHERE score IS NOT NULL) s
  JOIN students st ON s.student_id = st.student_id)
SELECT grade, subject, CAST(median(score) AS DOUBLE) AS median_score FROM base GROUP BY grade, subject
