SELECT alarm_seq, a.card_id, alarm_time, alarm_type, count(*) AS n_candidates,
       min(seq) AS seq, arg_min(ts, seq) AS ts, arg_min(value, seq) AS value
FROM $delivered_alarms a
JOIN $valid_payments p ON a.card_id = p.card_id AND abs(a.us - p.us) < 1000000
GROUP BY alarm_seq, a.card_id, alarm_time, alarm_type
