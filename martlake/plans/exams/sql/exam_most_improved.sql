WITH base AS (
  SELECT s.*, st.student_name, st.gender, st.class_id, st.class_name, st.grade, st.enroll_date
  FROM (SELECT DISTINCT * FROM scores WHERE score IS NOT NULL) s
  JOIN students st ON s.student_id = st.student_id),
d AS (SELECT student_id, any_value(class_id) AS class_id, any_value(class_name) AS class_name,
             any_value(student_name) AS student_name, exam_date,
             sum(CAST(score * 100 AS BIGINT)) AS s, count(*) AS c FROM base GROUP BY student_id, exam_date),
r AS (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY exam_date DESC) AS rn FROM d),
g AS (SELECT a.class_id, a.class_name, a.student_id, a.student_name,
             CAST(a.s * b.c - b.s * a.c AS DOUBLE) / CAST(a.c * b.c * 100 AS DOUBLE) AS gain
      FROM r a JOIN r b ON a.student_id = b.student_id AND a.rn = 1 AND b.rn = 2)
SELECT * FROM g WHERE gain = (SELECT max(gain) FROM g g2 WHERE g2.class_id = g.class_id)
