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
p AS (SELECT DISTINCT * FROM payment_info WHERE payment_status = '1602'),
paylines AS (
  SELECT l.id AS order_detail_id, l.order_id, p.user_id, l.sku_id, l.province_id, p.id AS payment_id,
         p.payment_type, CAST(p.callback_time AS DATE) AS date_id, p.callback_time, l.sku_num,
         l.split_original_amount, l.split_activity_amount, l.split_coupon_amount,
         l.split_total_amount AS split_payment_amount
  FROM lines l JOIN p ON l.order_id = p.order_id),
pay1d AS (
  SELECT date_id, user_id, count(DISTINCT order_id) AS payment_count_1d, CAST(sum(sku_num) AS BIGINT) AS payment_num_1d,
         CAST(sum(split_payment_amount) AS DECIMAL(16,2)) AS payment_amount_1d
  FROM paylines WHERE date_id IS NOT NULL GROUP BY date_id, user_id),
views AS (
  SELECT common.ar AS province_id, common.ba AS brand, common.ch AS channel, common.md AS model,
         common.mid AS mid_id, common.os AS operate_system, common.sid AS session_id,
         common.uid AS user_id, common.vc AS version_code, page.page_id AS page_id,
         page.last_page_id AS last_page_id, page.item AS page_item, page.item_type AS page_item_type,
         page.from_pos_id AS from_pos_id, page.from_pos_seq AS from_pos_seq, page.refer_id AS refer_id,
         page.during_time AS during_time, epoch_ms(ts + 28800000) AS view_time,
         CAST(epoch_ms(ts + 28800000) AS DATE) AS date_id
  FROM (SELECT DISTINCT * FROM behavior_log WHERE page IS NOT NULL))
SELECT DATE '2025-10-16' AS dt,
  (SELECT count(DISTINCT mid_id) FROM views WHERE date_id = DATE '2025-10-16' AND page_id = 'home') AS home_count,
  (SELECT count(DISTINCT mid_id) FROM views WHERE date_id = DATE '2025-10-16' AND page_id = 'good_detail') AS good_detail_count,
  (SELECT count(DISTINCT user_id) FROM cart_info WHERE CAST(create_time AS DATE) = DATE '2025-10-16'
     AND user_id IS NOT NULL AND user_id <> '') AS cart_count,
  (SELECT count(DISTINCT user_id) FROM user1d WHERE date_id = DATE '2025-10-16') AS order_count,
  (SELECT count(DISTINCT user_id) FROM pay1d WHERE date_id = DATE '2025-10-16') AS payment_count
