SELECT c.* REPLACE (
    coalesce(p.available_limit, c.available_limit) AS available_limit,
    coalesce(latitude, last_lat) AS last_lat,
    coalesce(longitude, last_lon) AS last_lon,
    coalesce(ts, last_ts) AS last_ts,
    coalesce(transaction_count, 0) + coalesce(n, 0) AS transaction_count)
FROM card_profiles c
LEFT JOIN (
    SELECT * FROM $numbered_payments QUALIFY n = max(n) OVER (PARTITION BY card_id)
) p USING (card_id)
