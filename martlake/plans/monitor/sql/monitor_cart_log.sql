WITH fav AS (
  SELECT DISTINCT id, user_id, sku_id, spu_id, create_time FROM favor_info
  WHERE dt = DATE '2025-10-16' AND is_cancel = '0'),
cart AS (SELECT DISTINCT id, user_id, sku_id, sku_num, create_time FROM cart_info WHERE dt = DATE '2025-10-16'),
paid AS (
  SELECT d.id, d.order_id, o.user_id, d.sku_id, d.sku_num, d.order_price,
         d.split_total_amount AS pay_amount, o.create_time
  FROM (SELECT DISTINCT id, order_id, sku_id, sku_num, order_price, split_total_amount
        FROM order_detail WHERE dt = DATE '2025-10-16') d
  JOIN (SELECT DISTINCT id, user_id, create_time FROM order_info WHERE order_status = '1001') o
    ON d.order_id = o.id),
views AS (
  SELECT DISTINCT user_id, sku_id, view_time, 1 AS pv FROM (
    SELECT user_id, sku_id, create_time AS view_time FROM fav
    UNION ALL
    SELECT CASE WHEN regexp_full_match(trim(user_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(user_id) AS BIGINT) END,
           sku_id, create_time FROM cart
    UNION ALL
    SELECT user_id, sku_id, create_time FROM paid)),
act AS (
  SELECT 'favor' AS k, CAST(user_id AS VARCHAR) AS who, sku_id, date_trunc('hour', create_time) AS hour_dt,
         0 AS units, CAST(0 AS DECIMAL(16,2)) AS amount FROM fav
  UNION ALL SELECT 'cart', user_id, sku_id, date_trunc('hour', create_time), sku_num, 0 FROM cart
  UNION ALL SELECT 'pay', CAST(user_id AS VARCHAR), sku_id, date_trunc('hour', create_time), sku_num, pay_amount
  FROM paid),
ph AS (
  SELECT sku_id, hour_dt,
         count(DISTINCT CASE WHEN k = 'favor' THEN who END) AS favor_uc,
         count(DISTINCT CASE WHEN k = 'cart' THEN who END) AS cart_uc,
         CAST(COALESCE(sum(CASE WHEN k = 'cart' THEN units END), 0) AS BIGINT) AS cart_num,
         count(DISTINCT CASE WHEN k = 'pay' THEN who END) AS pay_uc,
         CAST(COALESCE(sum(CASE WHEN k = 'pay' THEN units END), 0) AS BIGINT) AS pay_num,
         CAST(COALESCE(sum(CASE WHEN k = 'pay' THEN amount END), 0) AS DECIMAL(16,2)) AS pay_amt
  FROM act GROUP BY sku_id, hour_dt),
vh AS (
  SELECT sku_id, date_trunc('hour', view_time) AS hour_dt, count(DISTINCT user_id) AS view_uc,
         count(*) AS view_pv
  FROM views GROUP BY ALL),
sku AS (
  SELECT id AS sku_id, spu_id, category3_id, tm_id, price FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt DESC, operate_time DESC NULLS LAST) AS rn
    FROM sku_info) WHERE rn = 1),
conv AS (
  SELECT ph.sku_id, sku.spu_id, ph.hour_dt, favor_uc, cart_uc, cart_num, pay_uc, pay_num, pay_amt,
         COALESCE(view_uc, 0) AS view_uc, COALESCE(view_pv, 0) AS view_pv,
         CASE WHEN COALESCE(view_uc, 0) > 0
              THEN CAST(((20000 * pay_uc + view_uc) // (2 * view_uc)) * 0.0001 AS DECIMAL(38,4)) END AS pay_rate
  FROM ph LEFT JOIN vh USING (sku_id, hour_dt) LEFT JOIN sku USING (sku_id))
SELECT * FROM cart
