SELECT user_id, coalesce(list(card_id ORDER BY card_id) FILTER (card_id IS NOT NULL), []) AS cards
FROM user_profiles
LEFT JOIN card_profiles USING (user_id)
GROUP BY user_id
