WITH base AS (
  SELECT s.*, st.student_name, st.gender, st.class_id, st.class_name, st.grade, st.enroll_date
  FROM (SELECT DISTINCT * FROM scores WHERE score IS NOT NULL) s
  JOIN students st ON s.student_id = st.student_id),
st AS (SELECT student_id, any_value(class_id) AS class_id, any_value(class_name) AS class_name,
              sum(CAST(score * 100 AS BIGINT)) AS s, count(*) AS c FROM base GROUP BY student_id),
bd AS (SELECT *, CASE WHEN s >= c * 8000 THEN '80-100' WHEN s >= c * 6000 THEN '60-80' ELSE '0-60' END AS score_band FROM st),
cls AS (SELECT class_id, any_value(class_name) AS class_name, count(*) AS n FROM bd GROUP BY class_id),
names AS (SELECT * FROM (VALUES ('0-60'), ('60-80'), ('80-100')) v(score_band)),
k AS (SELECT class_id, score_band, count(*) AS k FROM bd GROUP BY ALL)
SELECT c.class_id, c.class_name, n.score_band, COALESCE(k.k, 0) AS student_count,
       CAST(COALESCE(k.k, 0) AS DOUBLE) / c.n AS share
FROM cls c CROSS JOIN names n LEFT JOIN k ON k.class_id = c.class_id AND k.score_band = n.score_band
