SELECT seq, card_id, ts, value, available_limit, latitude, longitude, anomaly_type
FROM $valid_payments
WHERE anomaly
