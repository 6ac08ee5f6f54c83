SELECT seq, card_id, 'LimitExceeded' AS alarm_type, ts AS alarm_time, value,
       available_limit AS card_limit
FROM $valid_payments
WHERE available_limit <= 0.001
