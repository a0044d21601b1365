WITH o AS (SELECT DISTINCT id, user_id, create_time, total_amount FROM order_info),
v AS (SELECT common.uid AS uid, common.sid AS session_id, common.ch AS channel, page.page_id AS page_id,
             TIMESTAMP '1970-01-01' + to_milliseconds(ts + 28800000) AS view_time
      FROM behavior_log WHERE page IS NOT NULL AND common.uid IS NOT NULL)
SELECT o.id AS order_id, o.user_id, o.create_time AS order_time, o.total_amount,
       v.view_time AS touch_time, v.session_id, v.channel, v.page_id
FROM o LEFT JOIN v ON v.uid = CAST(o.user_id AS VARCHAR) AND v.view_time <= o.create_time
QUALIFY ROW_NUMBER() OVER (PARTITION BY o.id ORDER BY v.view_time DESC NULLS LAST,
                           v.session_id NULLS LAST, v.channel NULLS LAST, v.page_id NULLS LAST) = 1
