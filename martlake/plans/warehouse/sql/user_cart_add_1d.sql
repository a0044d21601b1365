SELECT CAST(create_time AS DATE) AS date_id, user_id, count(*) AS cart_add_count_1d,
       CAST(sum(sku_num) AS BIGINT) AS cart_add_num_1d
FROM (SELECT DISTINCT id, user_id, sku_num, create_time FROM cart_info)
GROUP BY ALL
