SELECT card_id, user_id, available_limit
FROM $card_snapshot
WHERE isfinite(available_limit) AND available_limit >= 0
