SELECT seq, user_id, card_id, ts, count(*) OVER (PARTITION BY seq) AS n_conflicts,
       other_seq, card_id_2, distance_km
FROM (
    SELECT p.*, o.seq AS other_seq, o.card_id AS card_id_2, (p.us - o.us) / 3600e6 AS hours,
           2 * 6371 * asin(sqrt(least(1, greatest(0,
               pow(sin(radians(p.latitude - o.latitude) / 2), 2)
               + cos(radians(p.latitude)) * cos(radians(o.latitude))
               * pow(sin(radians(p.longitude - o.longitude) / 2), 2))))) AS distance_km
    FROM $valid_payments p
    JOIN $valid_payments o
      ON p.user_id = o.user_id AND p.card_id <> o.card_id AND p.us - o.us BETWEEN 1 AND 300000000
)
WHERE distance_km / hours >= 900
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY hours DESC, other_seq) = 1
