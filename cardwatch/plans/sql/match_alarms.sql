SELECT seq, p.card_id, p.ts, if(count(alarm_seq) > 0, 1, 0) AS flag, count(alarm_seq) AS n_alarms,
       arg_max(alarm_type, alarm_seq) AS alarm_type,
       list_sort(list_distinct(list(alarm_type))) AS alarm_types
FROM $valid_payments p
LEFT JOIN $stream_match_alarms USING (seq)
GROUP BY seq, p.card_id, p.ts
