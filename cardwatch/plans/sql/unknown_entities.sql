SELECT 'card' AS kind, card_id AS entity_id, count(*) AS n_payments, min(seq) AS first_seq
FROM payments
ANTI JOIN card_profiles USING (card_id)
WHERE card_id IS NOT NULL
GROUP BY card_id
UNION ALL
SELECT 'user', user_id, count(*), min(seq)
FROM payments
ANTI JOIN user_profiles USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
