-- Each valid payment with its card's previous arrival.
SELECT *,
       (us - previous.us) / 1e6 AS seconds,
       pow(sin(radians(latitude - previous.latitude) / 2), 2)
           + cos(radians(latitude)) * cos(radians(previous.latitude))
           * pow(sin(radians(longitude - previous.longitude) / 2), 2) AS haversine,
       2 * 6371 * asin(sqrt(least(1, greatest(0, haversine)))) AS km,
       CASE WHEN seconds > 0 THEN km / (seconds / 3600) END AS kmh
FROM (
    SELECT *, lag(struct_pack(seq, ts, us, value, latitude, longitude))
                  OVER (PARTITION BY card_id ORDER BY seq) AS previous
    FROM $valid_payments
)
WHERE previous IS NOT NULL
