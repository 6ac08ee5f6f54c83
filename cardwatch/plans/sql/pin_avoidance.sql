SELECT seq, card_id, 'PinAvoidance' AS alarm_type, ts AS alarm_time,
       previous.ts AS previous_transaction_time, ts AS current_transaction_time,
       previous.value AS previous_value, value AS current_value
FROM $payment_pairs
WHERE seconds < 300 AND value < 100 AND previous.value < 100
