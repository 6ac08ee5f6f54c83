WITH flags AS (
    SELECT payment_seq, alarm_type, count(*) OVER (PARTITION BY alarm_type) AS n
    FROM $all_alarms
    GROUP BY payment_seq, alarm_type
)
SELECT a.alarm_type AS type_a, b.alarm_type AS type_b, a.n AS n_a, b.n AS n_b, count(*) AS n_both,
       n_both / (n_a + n_b - n_both) AS jaccard
FROM flags a
JOIN flags b ON a.payment_seq = b.payment_seq AND a.alarm_type < b.alarm_type
GROUP BY type_a, type_b, n_a, n_b
