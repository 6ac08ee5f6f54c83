SELECT seq, card_id, 'ImpossibleTravel' AS alarm_type, ts AS alarm_time,
       latitude AS current_lat, longitude AS current_lon,
       previous.latitude AS previous_lat, previous.longitude AS previous_lon,
       round(km, 2) AS distance_km, seconds AS time_diff_sec, round(kmh, 2) AS estimated_speed_kmh
FROM $payment_pairs
WHERE kmh >= 900
