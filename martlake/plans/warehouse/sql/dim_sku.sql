SELECT id, price, sku_name, sku_desc, weight, is_sale, spu_id, category3_id, tm_id, create_time FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY operate_time DESC NULLS LAST,
                               create_time DESC NULLS LAST) AS rn
  FROM sku_info WHERE dt = DATE '2025-10-16') WHERE rn = 1
