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
user1d AS (
  SELECT date_id, user_id, count(DISTINCT order_id) AS order_count_1d, CAST(sum(sku_num) AS BIGINT) AS order_num_1d,
         CAST(sum(split_original_amount) AS DECIMAL(16,2)) AS order_original_amount_1d,
         CAST(sum(split_activity_amount) AS DECIMAL(16,2)) AS activity_reduce_amount_1d,
         CAST(sum(split_coupon_amount) AS DECIMAL(16,2)) AS coupon_reduce_amount_1d,
         CAST(sum(split_total_amount) AS DECIMAL(16,2)) AS order_total_amount_1d
  FROM lines GROUP BY date_id, user_id),
u AS (SELECT DISTINCT user_id, date_id FROM user1d
      WHERE date_id BETWEEN DATE '2025-10-16' - INTERVAL 6 DAY AND DATE '2025-10-16' AND user_id IS NOT NULL)
SELECT DATE '2025-10-16' AS dt, count(DISTINCT a.user_id) AS order_continuously_user_count
FROM u a JOIN u b ON a.user_id = b.user_id AND b.date_id = a.date_id + INTERVAL 1 DAY
JOIN u c ON a.user_id = c.user_id AND c.date_id = a.date_id + INTERVAL 2 DAY
