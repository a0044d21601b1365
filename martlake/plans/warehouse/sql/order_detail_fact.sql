WITH d AS (SELECT DISTINCT * FROM order_detail),
o AS (SELECT DISTINCT id, user_id, province_id FROM order_info),
lines AS (
  SELECT d.id, d.order_id, o.user_id, d.sku_id, o.province_id, CAST(d.create_time AS DATE) AS date_id,
         d.create_time, d.sku_num,
         CAST(d.sku_num * d.order_price AS DECIMAL(16,2)) AS split_original_amount,
         CAST(COALESCE(d.split_activity_amount, 0) AS DECIMAL(16,2)) AS split_activity_amount,
         CAST(COALESCE(d.split_coupon_amount, 0) AS DECIMAL(16,2)) AS split_coupon_amount,
         d.split_total_amount
  FROM d LEFT JOIN o ON d.order_id = o.id)
SELECT * FROM lines
