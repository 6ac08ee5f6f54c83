-- The valid payments, numbered from 1 within their card.
SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY seq) AS n
FROM $valid_payments
