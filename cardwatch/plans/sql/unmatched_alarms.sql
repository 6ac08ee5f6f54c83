SELECT alarm_seq, card_id, alarm_time, alarm_type
FROM $delivered_alarms
ANTI JOIN $stream_match_alarms USING (alarm_seq)
