WITH base AS (
  SELECT s.*, st.student_name, st.gender, st.class_id, st.class_name, st.grade, st.enroll_date
  FROM (SELECT DISTINCT * FROM scores WHERE score IS NOT NULL) s
  JOIN students st ON s.student_id = st.student_id),
r AS (SELECT *, CAST(date_trunc('month', exam_date) AS DATE) AS exam_month FROM base),
m AS (SELECT grade, exam_month, subject, max(score) AS max_score FROM r GROUP BY ALL)
SELECT DISTINCT r.grade, r.exam_month, r.subject, m.max_score, r.student_id, r.student_name
FROM r JOIN m ON r.grade = m.grade AND r.exam_month = m.exam_month AND r.subject = m.subject AND r.score = m.max_score
