WITH base AS (
  SELECT s.*, st.student_name, st.gender, st.class_id, st.class_name, st.grade, st.enroll_date
  FROM (SELECT DISTINCT * FROM scores WHERE score IS NOT NULL) s
  JOIN students st ON s.student_id = st.student_id),
g AS (SELECT grade, subject, avg(CAST(score AS DOUBLE)) AS mu, stddev_pop(CAST(score AS DOUBLE)) AS sd FROM base GROUP BY ALL)
SELECT b.grade, b.subject, b.student_id, b.student_name, b.score_id, b.score, g.sd AS grade_std,
       CASE WHEN g.sd <> 0 THEN (CAST(b.score AS DOUBLE) - g.mu) / g.sd END AS z_score
FROM base b JOIN g USING (grade, subject)
