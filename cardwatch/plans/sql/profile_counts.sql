SELECT (SELECT count(*) FROM card_profiles) AS card_count,
       (SELECT count(*) FROM user_profiles) AS user_count
