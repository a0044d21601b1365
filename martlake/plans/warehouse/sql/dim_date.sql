WITH b AS (SELECT min(dt) AS a, max(dt) AS z FROM order_info),
days AS (SELECT CAST(unnest(generate_series(a, z, INTERVAL 1 DAY)) AS DATE) AS date_id FROM b)
SELECT date_id, CAST(week(date_id) AS INTEGER) AS week_id, CAST(isodow(date_id) AS INTEGER) AS week_day,
       CAST(day(date_id) AS INTEGER) AS day, CAST(month(date_id) AS INTEGER) AS month,
       CAST(quarter(date_id) AS INTEGER) AS quarter, CAST(year(date_id) AS INTEGER) AS year,
       isodow(date_id) <= 5 AS is_workday, CAST(NULL AS VARCHAR) AS holiday_id
FROM days
