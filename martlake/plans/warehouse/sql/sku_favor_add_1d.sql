WITH sku AS (
  SELECT id AS sku_id, sku_name, spu_id, category3_id, tm_id FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt DESC NULLS LAST,
      operate_time DESC NULLS LAST, create_time DESC NULLS LAST) AS rn FROM sku_info) WHERE rn = 1)
SELECT f.date_id, f.sku_id, s.sku_name, s.spu_id, s.category3_id, s.tm_id, count(*) AS favor_add_count_1d
FROM (SELECT DISTINCT id, sku_id, CAST(create_time AS DATE) AS date_id FROM favor_info) f
LEFT JOIN sku s ON f.sku_id = s.sku_id GROUP BY ALL
