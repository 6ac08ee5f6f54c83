-- For each card, its latest application by a known user, with that user's place.
SELECT a.*, last_lat, last_lon
FROM card_applications a
JOIN user_profiles USING (user_id)
WHERE card_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY application_seq DESC) = 1
