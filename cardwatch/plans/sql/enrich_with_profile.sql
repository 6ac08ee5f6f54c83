SELECT seq, p.card_id, ts, value, c.card_id IS NOT NULL AS has_profile, avg_value, last_ts
FROM payments p
LEFT JOIN card_profiles c ON p.card_id = c.card_id
