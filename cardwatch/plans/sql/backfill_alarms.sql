SELECT seq, payment_seq, alarm_type, card_id, alarm_time,
       CAST(make_timestamp(epoch_us(alarm_time)) AS DATE) AS alarm_date, value, card_limit, average,
       * EXCLUDE (seq, payment_seq, alarm_type, card_id, alarm_time, value, card_limit, average)
FROM $all_alarms
