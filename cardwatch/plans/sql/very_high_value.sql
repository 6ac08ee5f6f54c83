SELECT seq, card_id, 'VeryHighValue' AS alarm_type, ts AS alarm_time, value
FROM $valid_payments
WHERE value >= 10000
