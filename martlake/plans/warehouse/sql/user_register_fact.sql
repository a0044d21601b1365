WITH u AS (SELECT id, min(create_time) AS create_time FROM user_info GROUP BY id),
r AS (SELECT DISTINCT * FROM behavior_log WHERE page.page_id = 'register' AND common.uid IS NOT NULL)
SELECT u.id AS user_id, CAST(u.create_time AS DATE) AS date_id, u.create_time,
       r.common.ch AS channel, r.common.ar AS province_id, r.common.vc AS version_code,
       r.common.mid AS mid_id, r.common.ba AS brand, r.common.md AS model, r.common.os AS operate_system
FROM u LEFT JOIN r ON CAST(u.id AS VARCHAR) = r.common.uid
