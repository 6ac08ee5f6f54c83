SELECT u.user_id, seq, card_id, ts, value
FROM (SELECT DISTINCT user_id, unnest(cards) AS card_id FROM user_profiles) u
JOIN $valid_payments USING (card_id)
