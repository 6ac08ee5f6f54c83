SELECT seq, coalesce(payment_seq, seq) AS payment_seq, card_id, alarm_type, alarm_time,
       * EXCLUDE (seq, payment_seq, card_id, alarm_type, alarm_time)
FROM (
    $negative_transaction
    UNION ALL BY NAME $very_high_value
    UNION ALL BY NAME $limit_exceeded
    UNION ALL BY NAME $rapid_transactions
    UNION ALL BY NAME $pin_avoidance
    UNION ALL BY NAME $impossible_travel
    UNION ALL BY NAME $many_no_pin
    UNION ALL BY NAME $ten_times_average
    UNION ALL BY NAME $dormant_card_activity
    UNION ALL BY NAME $multi_card_distance
)
