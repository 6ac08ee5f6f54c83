-- Each complete outside alarm once.
SELECT DISTINCT alarm_seq, card_id, alarm_time, alarm_type, epoch_us(alarm_time) AS us,
       CAST(make_timestamp(epoch_us(alarm_time)) AS DATE) AS alarm_date
FROM alarm_feed
WHERE card_id IS NOT NULL AND alarm_time IS NOT NULL AND alarm_type IS NOT NULL
