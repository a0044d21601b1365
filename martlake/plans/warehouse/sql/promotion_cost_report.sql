WITH d AS (SELECT DISTINCT id, order_id, sku_num * order_price AS original,
                  COALESCE(split_activity_amount, 0) AS by_activity,
                  COALESCE(split_coupon_amount, 0) AS by_coupon FROM order_detail),
o AS (SELECT DISTINCT id, user_id FROM order_info),
carried AS (
  SELECT DISTINCT 'activity' AS promo_kind, activity_id AS promo_id, order_detail_id
  FROM promotion_use WHERE source = 'order_detail_activity' AND activity_id IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'coupon', coupon_id, order_detail_id
  FROM promotion_use WHERE source = 'order_detail_coupon' AND coupon_id IS NOT NULL),
names AS (
  SELECT 'activity' AS promo_kind, id AS promo_id, activity_name AS promo_name
  FROM lookups WHERE source = 'activity_info'
  UNION ALL SELECT 'coupon', id, coupon_name FROM lookups WHERE source = 'coupon_info'),
sums AS (
  SELECT promo_kind, promo_id, COUNT(DISTINCT d.order_id) AS order_count,
         COUNT(DISTINCT o.user_id) AS user_count, SUM(original) AS original_amount,
         SUM(CASE promo_kind WHEN 'activity' THEN by_activity ELSE by_coupon END) AS reduce_amount
  FROM carried JOIN d ON d.id = order_detail_id LEFT JOIN o ON o.id = d.order_id
  GROUP BY promo_kind, promo_id)
SELECT promo_kind, promo_id, promo_name, order_count, user_count,
       CAST(original_amount AS DECIMAL(16,2)) AS original_amount,
       CAST(reduce_amount AS DECIMAL(16,2)) AS reduce_amount,
       CASE WHEN original_amount <> 0 THEN CAST(
         (CAST(reduce_amount * 100 AS HUGEINT) * 20000 + CAST(original_amount * 100 AS HUGEINT))
         // (2 * CAST(original_amount * 100 AS HUGEINT)) AS DECIMAL(20,0)) * 0.0001 END AS reduce_rate
FROM sums LEFT JOIN names USING (promo_kind, promo_id)
