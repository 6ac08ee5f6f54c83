SELECT user_id, last_ts, last_lat, last_lon, card_id
FROM (
    SELECT user_id, coalesce(last_ts, make_timestamptz(0)) AS last_ts,
           coalesce(last_lat, 0) AS last_lat, coalesce(last_lon, 0) AS last_lon, card_id,
           1 AS source, card_id AS position
    FROM card_profiles
    WHERE user_id IS NOT NULL
    UNION ALL
    SELECT user_id, ts, latitude, longitude, card_id, 2, seq FROM $valid_payments
    UNION ALL
    SELECT user_id, make_timestamptz(0), 0, 0, NULL, 3, 0 FROM user_profiles
)
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY source = 3, last_ts DESC, source, position) = 1
