WITH base AS (
  SELECT s.*, st.student_name, st.gender, st.class_id, st.class_name, st.grade, st.enroll_date
  FROM (SELECT DISTINCT * FROM scores WHERE score IS NOT NULL) s
  JOIN students st ON s.student_id = st.student_id),
t AS (SELECT grade, subject, student_id, any_value(student_name) AS student_name,
             CAST(sum(score) AS DECIMAL(15,2)) AS total_score FROM base GROUP BY grade, subject, student_id),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY grade, subject ORDER BY total_score DESC) AS INTEGER) AS rank,
             count(*) OVER (PARTITION BY grade, subject) AS n FROM t)
SELECT grade, subject, student_id, student_name, total_score, rank FROM r WHERE rank <= ceil(n / 10.0)
