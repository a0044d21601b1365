WITH logins AS (
  SELECT common.sid AS session_id, CAST(lt AS DATE) AS date_id, common.uid AS user_id, lt AS login_time,
         common.ch AS channel, common.ar AS province_id, common.vc AS version_code, common.mid AS mid_id,
         common.ba AS brand, common.md AS model, common.os AS operate_system
  FROM (SELECT *, row_number() OVER (PARTITION BY common.sid, CAST(lt AS DATE)
                                     ORDER BY ts, common.uid, page.page_id NULLS FIRST) AS rn
        FROM (SELECT *, epoch_ms(ts + 28800000) AS lt FROM behavior_log
              WHERE page IS NOT NULL AND common.uid IS NOT NULL AND NOT regexp_full_match(common.uid, '\s*')))
  WHERE rn = 1)
SELECT * FROM logins
