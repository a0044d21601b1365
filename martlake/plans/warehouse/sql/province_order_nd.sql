WITH d AS (SELECT DISTINCT * FROM order_detail),
o AS (SELECT DISTINCT id, user_id, province_id FROM order_info),
lines AS (
  SELECT d.id, d.order_id, o.user_id, d.sku_id, o.province_id, CAST(d.create_time AS DATE) AS date_id,
         d.create_time, d.sku_num,
         CAST(d.sku_num * d.order_price AS DECIMAL(16,2)) AS split_original_amount,
         CAST(COALESCE(d.split_activity_amount, 0) AS DECIMAL(16,2)) AS split_activity_amount,
         CAST(COALESCE(d.split_coupon_amount, 0) AS DECIMAL(16,2)) AS split_coupon_amount,
         d.split_total_amount
  FROM d LEFT JOIN o ON d.order_id = o.id),
p1d AS (
  SELECT date_id, province_id, count(DISTINCT order_id) AS c,
         sum(split_original_amount) AS a1, sum(split_activity_amount) AS a2,
         sum(split_coupon_amount) AS a3, sum(split_total_amount) AS a4
  FROM lines GROUP BY date_id, province_id)
SELECT province_id,
  CAST(sum(CASE WHEN date_id >= DATE '2025-10-16' - INTERVAL 6 DAY THEN c ELSE 0 END) AS BIGINT) AS order_count_7d,
  CAST(sum(CASE WHEN date_id >= DATE '2025-10-16' - INTERVAL 6 DAY THEN a1 ELSE 0 END) AS DECIMAL(16,2)) AS order_original_amount_7d,
  CAST(sum(CASE WHEN date_id >= DATE '2025-10-16' - INTERVAL 6 DAY THEN a2 ELSE 0 END) AS DECIMAL(16,2)) AS activity_reduce_amount_7d,
  CAST(sum(CASE WHEN date_id >= DATE '2025-10-16' - INTERVAL 6 DAY THEN a3 ELSE 0 END) AS DECIMAL(16,2)) AS coupon_reduce_amount_7d,
  CAST(sum(CASE WHEN date_id >= DATE '2025-10-16' - INTERVAL 6 DAY THEN a4 ELSE 0 END) AS DECIMAL(16,2)) AS order_total_amount_7d,
  CAST(sum(c) AS BIGINT) AS order_count_30d,
  CAST(sum(a1) AS DECIMAL(16,2)) AS order_original_amount_30d,
  CAST(sum(a2) AS DECIMAL(16,2)) AS activity_reduce_amount_30d,
  CAST(sum(a3) AS DECIMAL(16,2)) AS coupon_reduce_amount_30d,
  CAST(sum(a4) AS DECIMAL(16,2)) AS order_total_amount_30d
FROM p1d WHERE date_id BETWEEN DATE '2025-10-16' - INTERVAL 29 DAY AND DATE '2025-10-16'
GROUP BY province_id
