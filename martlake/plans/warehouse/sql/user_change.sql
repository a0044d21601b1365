WITH logins AS (
  SELECT common.sid AS session_id, CAST(lt AS DATE) AS date_id, common.uid AS user_id, lt AS login_time,
         common.ch AS channel, common.ar AS province_id, common.vc AS version_code, common.mid AS mid_id,
         common.ba AS brand, common.md AS model, common.os AS operate_system
  FROM (SELECT *, row_number() OVER (PARTITION BY common.sid, CAST(lt AS DATE)
                                     ORDER BY ts, common.uid, page.page_id NULLS FIRST) AS rn
        FROM (SELECT *, epoch_ms(ts + 28800000) AS lt FROM behavior_log
              WHERE page IS NOT NULL AND common.uid IS NOT NULL AND NOT regexp_full_match(common.uid, '\s*')))
  WHERE rn = 1),
logintd_d AS (
  SELECT u.id AS user_id, u.reg AS login_date_first, COALESCE(l.last, u.reg) AS login_date_last,
         CAST(COALESCE(l.c, 1) AS BIGINT) AS login_count_td
  FROM (SELECT id, CAST(min(create_time) AS DATE) AS reg FROM user_info
        WHERE dt <= DATE '2025-10-16' AND create_time < DATE '2025-10-16' + INTERVAL 1 DAY GROUP BY id) u
  LEFT JOIN (SELECT user_id, max(date_id) AS last, count(*) AS c FROM logins
             WHERE date_id <= DATE '2025-10-16' GROUP BY user_id) l
  ON CAST(u.id AS VARCHAR) = l.user_id),
logintd_y AS (
  SELECT u.id AS user_id, u.reg AS login_date_first, COALESCE(l.last, u.reg) AS login_date_last,
         CAST(COALESCE(l.c, 1) AS BIGINT) AS login_count_td
  FROM (SELECT id, CAST(min(create_time) AS DATE) AS reg FROM user_info
        WHERE dt <= DATE '2025-10-15' AND create_time < DATE '2025-10-15' + INTERVAL 1 DAY GROUP BY id) u
  LEFT JOIN (SELECT user_id, max(date_id) AS last, count(*) AS c FROM logins
             WHERE date_id <= DATE '2025-10-15' GROUP BY user_id) l
  ON CAST(u.id AS VARCHAR) = l.user_id)
SELECT DATE '2025-10-16' AS dt,
  (SELECT count(*) FROM logintd_d WHERE login_date_last = DATE '2025-10-16' - INTERVAL 7 DAY) AS user_churn_count,
  (SELECT count(*) FROM logintd_d t JOIN logintd_y y ON t.user_id = y.user_id
   WHERE t.login_date_last = DATE '2025-10-16' AND y.login_date_last <= DATE '2025-10-16' - INTERVAL 8 DAY) AS user_back_count
