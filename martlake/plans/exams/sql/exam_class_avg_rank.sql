WITH base AS (
  SELECT s.*, st.student_name, st.gender, st.class_id, st.class_name, st.grade, st.enroll_date
  FROM (SELECT DISTINCT * FROM scores WHERE score IS NOT NULL) s
  JOIN students st ON s.student_id = st.student_id),
t AS (SELECT subject, class_id, any_value(class_name) AS class_name, CAST(sum(CAST(score * 100 AS BIGINT)) AS DOUBLE) / CAST(count(score) * 100 AS DOUBLE) AS avg_score,
             sum(CAST(score * 100 AS BIGINT)) AS s, count(*) AS c
      FROM base GROUP BY subject, class_id)
SELECT subject, class_id, class_name, avg_score,
       CAST(rank() OVER (PARTITION BY subject ORDER BY s / c DESC) AS INTEGER) AS rank FROM t
