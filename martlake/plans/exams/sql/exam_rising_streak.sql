WITH base AS (
  SELECT s.*, st.student_name, st.gender, st.class_id, st.class_name, st.grade, st.enroll_date
  FROM (SELECT DISTINCT * FROM scores WHERE score IS NOT NULL) s
  JOIN students st ON s.student_id = st.student_id),
q AS (SELECT *, lag(score, 1) OVER w AS b, lag(score, 2) OVER w AS a FROM base
      WINDOW w AS (PARTITION BY student_id, subject ORDER BY exam_date, score_id))
SELECT student_id, student_name, subject, score_id AS end_score_id, exam_date AS end_date,
       printf('%.2f', a) || ',' || printf('%.2f', b) || ',' || printf('%.2f', score) AS score_sequence
FROM q WHERE a < b AND b < score
