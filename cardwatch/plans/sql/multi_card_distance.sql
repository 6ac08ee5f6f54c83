WITH RECURSIVE arrivals AS MATERIALIZED (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS n,
           struct_pack(us, seq, card_id, latitude, longitude) AS paid
    FROM $valid_payments
), steps AS (
    SELECT user_id, n, paid, [paid] AS kept,
           CASE WHEN false THEN {other: paid, seconds: 0e0, km: 0e0} END AS hit
    FROM arrivals
    WHERE n = 1
    UNION ALL
    SELECT user_id, n, paid, CASE WHEN hit IS NULL THEN entries[-5:] ELSE [] END, hit
    FROM (
        SELECT *, list_filter(
            list_transform(entries[:-2], lambda e: {
                other: e,
                seconds: abs(e.us - paid.us) / 1e6,
                km: 2 * 6371 * asin(sqrt(least(1, greatest(0,
                    pow(sin(radians(e.latitude - paid.latitude) / 2), 2)
                    + cos(radians(e.latitude)) * cos(radians(paid.latitude))
                    * pow(sin(radians(e.longitude - paid.longitude) / 2), 2)))))
            }),
            lambda c: c.other.card_id <> paid.card_id AND c.seconds > 0
                      AND c.km / (c.seconds / 3600) >= 900)[1] AS hit
        FROM (
            SELECT a.*, list_sort(list_append(s.kept, a.paid)) AS entries
            FROM steps s
            JOIN arrivals a ON a.user_id = s.user_id AND a.n = s.n + 1
        )
    )
)
SELECT paid.seq AS seq, paid.card_id AS card_id, 'MultiCardDistance' AS alarm_type,
       make_timestamptz(paid.us) AS alarm_time, user_id, hit.other.card_id AS card_id_2,
       paid.latitude AS lat1, paid.longitude AS lon1,
       hit.other.latitude AS lat2, hit.other.longitude AS lon2,
       hit.seconds AS time_diff_seconds, round(hit.km, 2) AS distance_km,
       round(hit.km / (hit.seconds / 3600), 2) AS estimated_speed_kmh
FROM steps
WHERE hit IS NOT NULL
