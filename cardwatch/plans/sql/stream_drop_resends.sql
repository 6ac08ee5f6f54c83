SELECT * EXCLUDE (us, utc_date)
FROM $valid_payments
QUALIFY seq = min(seq) OVER (
    PARTITION BY ts, value, card_id, user_id, available_limit, latitude, longitude)
