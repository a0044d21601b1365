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
  FROM paylines WHERE date_id IS NOT NULL GROUP BY date_id, user_id)
SELECT * FROM pay1d
