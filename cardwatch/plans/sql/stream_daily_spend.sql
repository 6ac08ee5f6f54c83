SELECT card_id, utc_date AS payment_date, count(*) AS n_payments,
       coalesce(sum(value) FILTER (value > 0), 0) AS spent,
       coalesce(-sum(value) FILTER (value < 0), 0) AS refunded,
       last(available_limit ORDER BY ts, seq) AS closing_limit
FROM $valid_payments
GROUP BY card_id, utc_date
