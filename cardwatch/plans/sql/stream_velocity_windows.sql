SELECT card_id, make_timestamptz(start * 60000000) AS window_start,
       make_timestamptz((start + 5) * 60000000) AS window_end,
       count(*) AS n_payments, count(*) FILTER (value < 100) AS n_low, max(value) AS max_value
FROM (
    SELECT card_id, value, CAST(floor(us / 60e6) AS BIGINT) - unnest(range(5)) AS start
    FROM $valid_payments
)
GROUP BY card_id, start
HAVING count(*) >= 2
