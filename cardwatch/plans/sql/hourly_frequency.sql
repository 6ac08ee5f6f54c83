SELECT card_id, CAST(bin AS INTEGER) AS hour_of_day,
       count(*) FILTER (hour(make_timestamp(us)) = bin) AS n_payments
FROM (SELECT card_id, us, unnest(range(24)) AS bin FROM $valid_payments)
GROUP BY card_id, bin
