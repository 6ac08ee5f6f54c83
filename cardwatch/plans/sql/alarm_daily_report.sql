WITH daily AS (
    SELECT alarm_date, alarm_type, count(*) AS n_alarms, count(DISTINCT card_id) AS n_cards,
           (SELECT count(*) FROM $valid_payments WHERE utc_date = alarm_date) AS n_payments
    FROM $delivered_alarms
    GROUP BY alarm_date, alarm_type
)
SELECT *, 1000 * n_alarms / nullif(n_payments, 0) AS per_thousand,
       (SELECT coalesce(sum(n_alarms), 0) / 7
        FROM daily
        WHERE alarm_type = d.alarm_type AND d.alarm_date - alarm_date BETWEEN 1 AND 7
       ) AS prior_week_mean
FROM daily d
