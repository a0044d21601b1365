WITH base AS (
  SELECT s.*, st.student_name, st.gender, st.class_id, st.class_name, st.grade, st.enroll_date
  FROM (SELECT DISTINCT * FROM scores WHERE score IS NOT NULL) s
  JOIN students st ON s.student_id = st.student_id)
SELECT grade, student_name, CASE WHEN sum(score) <> 0 THEN stddev_pop(CAST(score AS DOUBLE)) / avg(CAST(score AS DOUBLE)) END AS relative_std FROM base GROUP BY ALL
