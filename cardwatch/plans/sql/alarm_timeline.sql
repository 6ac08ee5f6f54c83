WITH marks AS (
    SELECT a.seq AS raised_by, alarm_type, min(p.seq) AS seq
    FROM $all_alarms a
    JOIN $valid_payments p ON a.card_id = p.card_id AND abs(epoch_us(alarm_time) - p.us) < 1000000
    GROUP BY a.seq, payment_seq, alarm_type
)
SELECT seq, card_id, ts, if(count(raised_by) > 0, 1, 0) AS flag, count(raised_by) AS n_alarms,
       last(alarm_type ORDER BY raised_by, alarm_type) AS alarm_type,
       list_sort(list_distinct(list(alarm_type))) AS alarm_types
FROM $valid_payments
LEFT JOIN marks USING (seq)
GROUP BY seq, card_id, ts
