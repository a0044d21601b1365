WITH base AS (
  SELECT s.*, st.student_name, st.gender, st.class_id, st.class_name, st.grade, st.enroll_date
  FROM (SELECT DISTINCT * FROM scores WHERE score IS NOT NULL) s
  JOIN students st ON s.student_id = st.student_id)
SELECT class_name, student_name, subject, CAST(sum(CAST(score * 100 AS BIGINT)) AS DOUBLE) / CAST(count(score) * 100 AS DOUBLE) AS avg_score FROM base GROUP BY ALL
