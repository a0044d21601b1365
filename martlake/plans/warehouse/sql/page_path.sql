WITH views AS (
  SELECT common.ar AS province_id, common.ba AS brand, common.ch AS channel, common.md AS model,
         common.mid AS mid_id, common.os AS operate_system, common.sid AS session_id,
         common.uid AS user_id, common.vc AS version_code, page.page_id AS page_id,
         page.last_page_id AS last_page_id, page.item AS page_item, page.item_type AS page_item_type,
         page.from_pos_id AS from_pos_id, page.from_pos_seq AS from_pos_seq, page.refer_id AS refer_id,
         page.during_time AS during_time, epoch_ms(ts + 28800000) AS view_time,
         CAST(epoch_ms(ts + 28800000) AS DATE) AS date_id
  FROM (SELECT DISTINCT * FROM behavior_log WHERE page IS NOT NULL)),
s AS (
  SELECT page_id, row_number() OVER w AS rn, lead(page_id) OVER w AS nxt, lead(1) OVER w AS has_next
  FROM views WHERE date_id = DATE '2025-10-16'
  WINDOW w AS (PARTITION BY session_id ORDER BY view_time NULLS FIRST, page_id NULLS FIRST,
               last_page_id NULLS FIRST, during_time NULLS FIRST))
SELECT DATE '2025-10-16' AS dt, 'step-' || rn || ':' || page_id AS source,
       CASE WHEN has_next IS NULL THEN 'null' ELSE 'step-' || (rn + 1) || ':' || nxt END AS target,
       count(*) AS path_count
FROM s GROUP BY ALL
