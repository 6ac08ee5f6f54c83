SELECT seq, card_id, 'NegativeTransaction' AS alarm_type, ts AS alarm_time, value
FROM $valid_payments
WHERE value < 0
