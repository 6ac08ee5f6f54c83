SELECT *, false AS is_new FROM card_profiles
UNION ALL
SELECT card_id, user_id, avg_value, 0.2 * avg_value, credit_limit, credit_limit,
       last_lat, last_lon, opened_at, 0, true
FROM $latest_applications
ANTI JOIN card_profiles USING (card_id)
