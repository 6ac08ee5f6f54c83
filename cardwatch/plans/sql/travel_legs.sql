SELECT seq, card_id, previous.seq AS previous_seq, km AS distance_km, seconds AS elapsed_sec,
       kmh AS speed_kmh, km * 4 AS min_travel_sec
FROM $payment_pairs
