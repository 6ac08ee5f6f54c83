SELECT card_id, user_id, last_ts,
       (epoch_us(TIMESTAMP '2025-01-01') - coalesce(epoch_us(last_ts), 0)) / 86400e6 AS idle_days
FROM card_profiles
WHERE idle_days >= 30
