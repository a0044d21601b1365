WITH h AS (SELECT DISTINCT id AS order_id, total_amount FROM order_info),
l AS (SELECT order_id, SUM(split_total_amount) AS amount
      FROM (SELECT DISTINCT id, order_id, split_total_amount FROM order_detail) GROUP BY order_id),
p AS (SELECT order_id, SUM(total_amount) AS amount, COUNT(*) AS n
      FROM (SELECT DISTINCT id, order_id, total_amount FROM payment_info WHERE payment_status = '1602')
      GROUP BY order_id),
ids AS (SELECT order_id FROM h UNION SELECT order_id FROM l UNION SELECT order_id FROM p)
SELECT ids.order_id, CAST(h.total_amount AS DECIMAL(16,2)) AS header_amount,
       CAST(l.amount AS DECIMAL(16,2)) AS line_amount, CAST(p.amount AS DECIMAL(16,2)) AS paid_amount,
       COALESCE(p.n, 0) AS payment_count
FROM ids LEFT JOIN h USING (order_id) LEFT JOIN l USING (order_id) LEFT JOIN p USING (order_id)
WHERE h.total_amount IS NULL OR l.amount IS NULL OR h.total_amount <> l.amount
   OR (p.amount IS NOT NULL AND p.amount <> h.total_amount)
