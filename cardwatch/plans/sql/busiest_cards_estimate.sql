SELECT card_id, count(*) AS est_payments, CAST(sum(count(*)) OVER () AS BIGINT) AS n_total
FROM $valid_payments
GROUP BY card_id
QUALIFY 1000 * est_payments >= n_total
