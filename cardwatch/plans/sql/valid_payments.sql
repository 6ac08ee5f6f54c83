-- The payments that have every field but the labels, with the time in microseconds as `us`.
SELECT *, epoch_us(ts) AS us, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS utc_date
FROM payments
WHERE ts IS NOT NULL AND card_id IS NOT NULL AND user_id IS NOT NULL
  AND isfinite(value) AND isfinite(available_limit) AND isfinite(latitude) AND isfinite(longitude)
