WITH base AS (
  SELECT s.*, st.student_name, st.gender, st.class_id, st.class_name, st.grade, st.enroll_date
  FROM (SELECT DISTINCT * FROM scores WHERE score IS NOT NULL) s
  JOIN students st ON s.student_id = st.student_id),
t AS (SELECT any_value(class_id) AS class_id, any_value(class_name) AS class_name, student_id,
             any_value(student_name) AS student_name, CAST(sum(CAST(score * 100 AS BIGINT)) AS DOUBLE) / CAST(count(score) * 100 AS DOUBLE) AS avg_score,
             CASE WHEN sum(score) <> 0 THEN stddev_pop(CAST(score AS DOUBLE)) / avg(CAST(score AS DOUBLE)) END AS volatility
      FROM base GROUP BY student_id)
SELECT *, CAST(rank() OVER (PARTITION BY class_id ORDER BY round(volatility, 12) DESC NULLS LAST) AS INTEGER) AS rank FROM t
