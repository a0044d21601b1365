WITH base AS (
  SELECT s.*, st.student_name, st.gender, st.class_id, st.class_name, st.grade, st.enroll_date
  FROM (SELECT DISTINCT * FROM scores WHERE score IS NOT NULL) s
  JOIN students st ON s.student_id = st.student_id),
m AS (SELECT class_id, subject, sum(CAST(score * 100 AS BIGINT)) AS s, count(*) AS c FROM base GROUP BY class_id, subject)
SELECT b.class_id, b.class_name, b.student_id, b.student_name, b.subject, b.score_id, b.exam_date, b.score,
       CAST(m.s AS DOUBLE) / CAST(m.c * 100 AS DOUBLE) AS class_avg,
       CAST(CAST(b.score * 100 AS BIGINT) * m.c - m.s AS DOUBLE) / CAST(m.c * 100 AS DOUBLE) AS gap
FROM base b JOIN m USING (class_id, subject)
