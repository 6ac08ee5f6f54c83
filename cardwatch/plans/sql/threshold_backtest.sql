WITH trials AS (
    SELECT rule_name, unnest(thresholds) AS threshold
    FROM (VALUES
        ('very_high_value', [2000, 5000, 10000, 15000]),
        ('rapid_transactions', [1, 5, 10, 60]),
        ('pin_avoidance', [60, 120, 300, 600]),
        ('impossible_travel', [300, 600, 900, 1200]),
        ('many_no_pin', [3, 5, 7, 9]),
        ('ten_times_average', [3, 5, 10, 20])
    ) listed(rule_name, thresholds)
), alarms AS (
    SELECT trials.*, card_id, seq
    FROM trials JOIN $valid_payments ON rule_name = 'very_high_value' AND value >= threshold
    UNION ALL
    SELECT trials.*, card_id, seq
    FROM trials JOIN $payment_pairs ON CASE rule_name
        WHEN 'rapid_transactions' THEN seconds < threshold
        WHEN 'pin_avoidance' THEN seconds < threshold AND value < 100 AND previous.value < 100
        WHEN 'impossible_travel' THEN kmh >= threshold END
    UNION ALL
    SELECT trials.*, card_id, seq
    FROM trials JOIN $payment_blocks ON rule_name = 'many_no_pin' AND low_count >= threshold
    UNION ALL
    SELECT trials.*, card_id, seq
    FROM $rolling_baseline
    JOIN $window_members USING (card_id, window_no)
    JOIN trials ON rule_name = 'ten_times_average' AND value >= threshold * baseline
)
SELECT rule_name, threshold, count(seq) AS n_alarms, count(DISTINCT alarms.card_id) AS n_cards,
       count(DISTINCT seq) FILTER (anomaly) AS n_true
FROM trials
LEFT JOIN alarms USING (rule_name, threshold)
LEFT JOIN payments USING (seq)
GROUP BY rule_name, threshold
