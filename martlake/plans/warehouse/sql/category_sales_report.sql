WITH d AS (SELECT DISTINCT id, order_id, sku_id, create_time::DATE AS date_id, sku_num, split_total_amount
           FROM order_detail),
o AS (SELECT DISTINCT id, user_id FROM order_info),
sku AS (SELECT id, arg_max(category3_id, (COALESCE(operate_time, TIMESTAMP '1900-01-01'), create_time)) AS c3
        FROM sku_info WHERE dt = DATE '2025-10-16' GROUP BY id),
look AS (SELECT DISTINCT source, id, name, category2_id, category1_id FROM lookups WHERE dt = DATE '2025-10-16'),
cat AS (
  SELECT sku.id AS sku_id, sku.c3, l3.name AS n3, l3.category2_id AS c2, l2.name AS n2,
         l2.category1_id AS c1, l1.name AS n1
  FROM sku LEFT JOIN look l3 ON l3.source = 'base_category3' AND l3.id = sku.c3
  LEFT JOIN look l2 ON l2.source = 'base_category2' AND l2.id = l3.category2_id
  LEFT JOIN look l1 ON l1.source = 'base_category1' AND l1.id = l2.category1_id),
lines AS (SELECT d.*, o.user_id, cat.* EXCLUDE (sku_id) FROM d LEFT JOIN o ON o.id = d.order_id
          LEFT JOIN cat ON cat.sku_id = d.sku_id),
levels AS (
  SELECT 1 AS category_level, c1 AS category_id, n1 AS category_name, lines.* FROM lines
  UNION ALL SELECT 2, c2, n2, lines.* FROM lines
  UNION ALL SELECT 3, c3, n3, lines.* FROM lines)
SELECT DATE '2025-10-16' AS dt, n AS recent_days, category_level, category_id,
       MAX(category_name) AS category_name, COUNT(DISTINCT order_id) AS order_count,
       COUNT(DISTINCT user_id) AS user_count, CAST(SUM(sku_num) AS BIGINT) AS order_num,
       CAST(SUM(split_total_amount) AS DECIMAL(16,2)) AS total_amount
FROM levels, (VALUES (1), (7), (30)) h(n)
WHERE date_id > DATE '2025-10-16' - n AND date_id <= DATE '2025-10-16'
GROUP BY n, category_level, category_id
