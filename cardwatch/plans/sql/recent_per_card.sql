SELECT seq, card_id,
       CAST(row_number() OVER (PARTITION BY card_id ORDER BY seq DESC) AS INTEGER) AS recency,
       ts, value, available_limit
FROM $valid_payments
QUALIFY recency <= 10000
