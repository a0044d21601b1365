SELECT DISTINCT id, user_id, sku_id, sku_name, sku_num, create_time
FROM cart_info WHERE dt <= DATE '2025-10-16' AND is_ordered = '0'
