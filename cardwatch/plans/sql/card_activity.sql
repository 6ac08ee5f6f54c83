SELECT 'payment' AS event_kind, seq AS event_seq, card_id, ts AS event_time,
       anomaly_type AS event_type, value
FROM $valid_payments
WHERE card_id IN (SELECT card_id FROM watch_requests WHERE user_id IS NULL)
UNION ALL
SELECT 'alarm', alarm_seq, card_id, alarm_time, alarm_type, NULL
FROM $delivered_alarms
WHERE card_id IN (SELECT card_id FROM watch_requests WHERE user_id IS NULL AND use_alarms)
