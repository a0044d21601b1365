WITH base AS (
  SELECT s.*, st.student_name, st.gender, st.class_id, st.class_name, st.grade, st.enroll_date
  FROM (SELECT DISTINCT * FROM scores WHERE score IS NOT NULL) s
  JOIN students st ON s.student_id = st.student_id),
m AS (SELECT class_id, any_value(class_name) AS class_name, subject, date_trunc('month', exam_date) AS exam_month,
             CAST(sum(CAST(score * 100 AS BIGINT)) AS DOUBLE) / CAST(count(score) * 100 AS DOUBLE) AS avg_score FROM base GROUP BY class_id, subject, date_trunc('month', exam_date))
SELECT a.class_id, a.class_name, a.subject, CAST(a.exam_month AS DATE) AS exam_month, a.avg_score,
       b.avg_score AS prev_avg_score,
       CASE WHEN b.avg_score <> 0 THEN (a.avg_score - b.avg_score) / b.avg_score END AS mom_change
FROM m a LEFT JOIN m b ON a.class_id = b.class_id AND a.subject = b.subject
  AND b.exam_month = a.exam_month - INTERVAL 1 MONTH
