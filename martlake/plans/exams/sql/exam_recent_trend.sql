WITH base AS (
  SELECT s.*, st.student_name, st.gender, st.class_id, st.class_name, st.grade, st.enroll_date
  FROM (SELECT DISTINCT * FROM scores WHERE score IS NOT NULL) s
  JOIN students st ON s.student_id = st.student_id),
r AS (SELECT *, row_number() OVER (PARTITION BY student_id, subject ORDER BY exam_date DESC, score_id DESC) AS rn FROM base),
p AS (SELECT student_id, any_value(student_name) AS student_name, subject,
             max(CASE WHEN rn = 1 THEN score END) AS latest_score,
             max(CASE WHEN rn = 2 THEN score END) AS previous_score,
             max(CASE WHEN rn = 3 THEN score END) AS third_score
      FROM r WHERE rn <= 3 GROUP BY student_id, subject)
SELECT *, CASE WHEN previous_score <> 0 THEN CAST((latest_score - previous_score) * 100 AS DOUBLE) / CAST(previous_score * 100 AS DOUBLE) END AS change_latest,
          CASE WHEN third_score <> 0 THEN CAST((previous_score - third_score) * 100 AS DOUBLE) / CAST(third_score * 100 AS DOUBLE) END AS change_previous
FROM p
