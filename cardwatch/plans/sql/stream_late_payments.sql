SELECT seq, card_id, ts, max(ts) OVER (ORDER BY seq) AS progress_ts,
       (epoch_us(progress_ts) - us) / 1e6 AS late_sec
FROM $valid_payments
QUALIFY ts < progress_ts
