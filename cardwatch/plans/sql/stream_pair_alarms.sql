SELECT seq, alarm_type, p.card_id, alarm_time, previous.ts AS previous_transaction_time,
       seconds AS elapsed_sec, value AS current_value, previous.value AS previous_value,
       distance_km, estimated_speed_kmh
FROM ($rapid_transactions UNION ALL BY NAME $pin_avoidance UNION ALL BY NAME $impossible_travel)
JOIN $payment_pairs p USING (seq)
