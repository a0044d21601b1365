SELECT id, substr(name, 1, 1) || '*' AS name,
       CASE WHEN regexp_full_match(phone_num, '1(3[0-9]|4[014-9]|5[0-35-9]|6[25-7]|7[0-8]|8[0-9]|9[0-35-9])[0-9]{8}')
            THEN substr(phone_num, 1, 3) || '*' END AS phone_num,
       CASE WHEN regexp_full_match(email, '[A-Za-z0-9_-]+@[A-Za-z0-9_-]+(\.[A-Za-z0-9_-]+)+')
            THEN '*@' || split_part(email, '@', 2) END AS email,
       user_level, birthday, gender, create_time, operate_time,
       DATE '2025-10-16' AS start_date, DATE '9999-12-31' AS end_date
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt DESC, operate_time DESC NULLS LAST,
      name DESC NULLS LAST, phone_num DESC NULLS LAST, email DESC NULLS LAST, user_level DESC NULLS LAST, birthday DESC NULLS LAST, gender DESC NULLS LAST, create_time DESC NULLS LAST) AS rn
      FROM user_info WHERE dt <= DATE '2025-10-16') WHERE rn = 1
