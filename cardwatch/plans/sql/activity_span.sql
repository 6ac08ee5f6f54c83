SELECT card_id, min(ts) AS first_ts, max(ts) AS last_ts,
       make_timestamptz(min(us) - CAST(round((max(us) - min(us)) * 0.05) AS BIGINT)) AS axis_start,
       make_timestamptz(max(us) + CAST(round((max(us) - min(us)) * 0.05) AS BIGINT)) AS axis_end,
       count(DISTINCT utc_date) > 1 AS multi_day
FROM $valid_payments
GROUP BY card_id
