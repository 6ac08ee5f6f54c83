WITH opened AS $latest_applications
SELECT user_id,
       coalesce((SELECT list(card_id ORDER BY card_id) FROM opened WHERE user_id = u.user_id), [])
           AS cards,
       last_lat, last_lon,
       (SELECT count(*) FROM opened) AS card_count, count(*) OVER () AS user_count
FROM user_profiles u
