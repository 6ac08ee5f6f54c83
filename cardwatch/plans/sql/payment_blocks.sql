-- Each card's full blocks of ten payments.
SELECT max(seq) AS seq, card_id, arg_max(ts, seq) AS ts,
       CAST(count(*) FILTER (value < 100) AS INTEGER) AS low_count
FROM $numbered_payments
GROUP BY card_id, (n - 1) // 10
HAVING count(*) = 10
