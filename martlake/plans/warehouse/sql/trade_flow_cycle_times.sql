WITH flow AS (
WITH o AS (
  SELECT DISTINCT id, user_id, province_id, create_time, original_total_amount,
         activity_reduce_amount, coupon_reduce_amount, total_amount
  FROM order_info WHERE dt <= DATE '2025-10-16' AND create_time < TIMESTAMP '2025-10-17 00:00:00'),
p AS (
  SELECT order_id, callback_time AS payment_time, total_amount AS payment_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY callback_time, id) AS rn
    FROM payment_info WHERE dt <= DATE '2025-10-16' AND payment_status = '1602'
      AND callback_time < TIMESTAMP '2025-10-17 00:00:00') WHERE rn = 1),
f AS (
  SELECT order_id, min(create_time) AS finish_time FROM order_status_log
  WHERE dt <= DATE '2025-10-16' AND order_status = '1004'
    AND create_time < TIMESTAMP '2025-10-17 00:00:00' GROUP BY order_id)
SELECT o.id AS order_id, o.user_id, o.province_id, CAST(o.create_time AS DATE) AS order_date_id,
       o.create_time AS order_time, CAST(p.payment_time AS DATE) AS payment_date_id, p.payment_time,
       CAST(f.finish_time AS DATE) AS finish_date_id, f.finish_time, o.original_total_amount,
       CAST(COALESCE(o.activity_reduce_amount, 0) AS DECIMAL(16,2)) AS activity_reduce_amount,
       CAST(COALESCE(o.coupon_reduce_amount, 0) AS DECIMAL(16,2)) AS coupon_reduce_amount,
       o.total_amount,
       CAST(COALESCE(p.payment_amount, 0) AS DECIMAL(16,2)) AS payment_amount,
       COALESCE(CAST(f.finish_time AS DATE), DATE '9999-12-31') AS part_dt
FROM o LEFT JOIN p ON o.id = p.order_id LEFT JOIN f ON o.id = f.order_id
)
SELECT finish_date_id AS finish_date, count(*) AS finished_orders, count(payment_time) AS paid_orders,
       CAST(sum(epoch_us(payment_time) - epoch_us(order_time)) AS DOUBLE) / (count(payment_time) * 3600000000.0) AS avg_hours_to_payment,
       CAST(sum(epoch_us(finish_time) - epoch_us(payment_time)) AS DOUBLE) / (count(payment_time) * 3600000000.0) AS avg_hours_payment_to_finish
FROM flow WHERE finish_time IS NOT NULL GROUP BY finish_date_id
