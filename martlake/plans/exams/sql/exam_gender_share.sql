WITH base AS (
  SELECT s.*, st.student_name, st.gender, st.class_id, st.class_name, st.grade, st.enroll_date
  FROM (SELECT DISTINCT * FROM scores WHERE score IS NOT NULL) s
  JOIN students st ON s.student_id = st.student_id),
roster AS (SELECT class_id, gender, any_value(class_name) AS class_name, count(*) AS k FROM students GROUP BY class_id, gender),
size AS (SELECT class_id, sum(k) AS n FROM roster GROUP BY class_id),
m AS (SELECT class_id, gender, CAST(sum(CAST(score * 100 AS BIGINT)) AS DOUBLE) / CAST(count(score) * 100 AS DOUBLE) AS avg_score FROM base GROUP BY class_id, gender)
SELECT r.class_id, r.class_name, r.gender, m.avg_score, CAST(r.k AS DOUBLE) / s.n AS share
FROM roster r JOIN size s USING (class_id)
LEFT JOIN m ON r.class_id = m.class_id AND r.gender IS NOT DISTINCT FROM m.gender
