SELECT seq, card_id, ts,
       count(*) OVER (by_time RANGE BETWEEN 300000000 PRECEDING AND 1 PRECEDING) AS n_5min,
       count(*) OVER last_day AS n_24h,
       max(value) OVER last_day AS max_24h,
       avg(value) FILTER (value >= 0) OVER past AS past_mean,
       (us - max(us) OVER past) / 1e6 AS idle_sec
FROM $valid_payments
WINDOW by_time AS (PARTITION BY card_id ORDER BY us),
       last_day AS (by_time RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING),
       past AS (by_time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
