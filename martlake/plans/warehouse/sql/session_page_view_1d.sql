WITH views AS (
  SELECT common.ar AS province_id, common.ba AS brand, common.ch AS channel, common.md AS model,
         common.mid AS mid_id, common.os AS operate_system, common.sid AS session_id,
         common.uid AS user_id, common.vc AS version_code, page.page_id AS page_id,
         page.last_page_id AS last_page_id, page.item AS page_item, page.item_type AS page_item_type,
         page.from_pos_id AS from_pos_id, page.from_pos_seq AS from_pos_seq, page.refer_id AS refer_id,
         page.during_time AS during_time, epoch_ms(ts + 28800000) AS view_time,
         CAST(epoch_ms(ts + 28800000) AS DATE) AS date_id
  FROM (SELECT DISTINCT * FROM behavior_log WHERE page IS NOT NULL)),
sessions AS (
  SELECT date_id, session_id, mid_id, brand, model, operate_system, version_code, channel,
         sum(COALESCE(during_time, 0)) AS during_time_1d, count(*) AS page_count_1d
  FROM views GROUP BY ALL)
SELECT * FROM sessions
