SELECT id, substr(name, 1, 1) || '*' AS name,
       CASE WHEN regexp_full_match(phone_num, '1(3[0-9]|4[014-9]|5[0-35-9]|6[25-7]|7[0-8]|8[0-9]|9[0-35-9])[0-9]{8}')
            THEN substr(phone_num, 1, 3) || '*' END AS phone_num,
       CASE WHEN regexp_full_match(email, '[A-Za-z0-9_-]+@[A-Za-z0-9_-]+(\.[A-Za-z0-9_-]+)+')
            THEN '*@' || split_part(email, '@', 2) END AS email,
       user_level, birthday, gender, create_time, operate_time, dt
FROM (SELECT DISTINCT * FROM user_info)
