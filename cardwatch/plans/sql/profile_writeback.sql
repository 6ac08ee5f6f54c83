SELECT card_id, user_id, coalesce(latest_mean, avg_value) AS avg_value, std_dev, credit_limit,
       available_limit, last_lat, last_lon, coalesce(first_ts, last_ts) AS last_ts,
       transaction_count
FROM card_profiles
FULL JOIN (
    SELECT card_id, arg_min(ts, seq) AS first_ts FROM $valid_payments GROUP BY card_id
) USING (card_id)
LEFT JOIN (
    SELECT card_id, arg_max(window_mean, window_no) AS latest_mean
    FROM $rolling_baseline
    WHERE n_used > 0
    GROUP BY card_id
) USING (card_id)
