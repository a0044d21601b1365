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
sku AS (
  SELECT id AS sku_id, sku_name, spu_id, category3_id, tm_id FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt DESC NULLS LAST,
      operate_time DESC NULLS LAST, create_time DESC NULLS LAST) AS rn FROM sku_info) WHERE rn = 1)
SELECT l.date_id, l.user_id, l.sku_id, s.sku_name, s.spu_id, s.category3_id, s.tm_id,
       count(*) AS order_count_1d, CAST(sum(l.sku_num) AS BIGINT) AS order_num_1d,
       CAST(sum(split_original_amount) AS DECIMAL(16,2)) AS order_original_amount_1d,
       CAST(sum(split_activity_amount) AS DECIMAL(16,2)) AS activity_reduce_amount_1d,
       CAST(sum(split_coupon_amount) AS DECIMAL(16,2)) AS coupon_reduce_amount_1d,
       CAST(sum(split_total_amount) AS DECIMAL(16,2)) AS order_total_amount_1d
FROM lines l LEFT JOIN sku s ON l.sku_id = s.sku_id
GROUP BY l.date_id, l.user_id, l.sku_id, s.sku_name, s.spu_id, s.category3_id, s.tm_id
