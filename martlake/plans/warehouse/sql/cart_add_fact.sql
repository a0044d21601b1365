SELECT DISTINCT id, user_id, sku_id, CAST(create_time AS DATE) AS date_id, create_time, sku_num
FROM cart_info
