SELECT card_id, n_payments, first_ts, last_ts, multi_day, hour_counts, centre_lat, centre_lon
FROM $location_centroid
JOIN $activity_span USING (card_id)
JOIN (
    SELECT card_id, list(n_payments ORDER BY hour_of_day) AS hour_counts
    FROM $hourly_frequency
    GROUP BY card_id
) USING (card_id)
