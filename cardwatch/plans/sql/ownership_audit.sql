SELECT card_id, user_id, owns IS NOT NULL AS is_owner, lists IS NOT NULL AS is_listed,
       coalesce(n, 0) AS n_payments
FROM (SELECT card_id, user_id, true AS owns FROM card_profiles)
FULL JOIN (
    SELECT DISTINCT unnest(cards) AS card_id, user_id, true AS lists FROM user_profiles
) USING (card_id, user_id)
FULL JOIN (SELECT card_id, user_id, count(*) AS n FROM payments GROUP BY ALL) USING (card_id, user_id)
WHERE card_id IS NOT NULL AND user_id IS NOT NULL AND (owns IS NULL OR lists IS NULL)
