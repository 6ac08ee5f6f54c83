SELECT alarm_date,
       CAST(row_number() OVER (
           PARTITION BY alarm_date ORDER BY n_types DESC, n_alarms DESC, card_id
       ) AS INTEGER) AS review_rank,
       card_id, user_id, n_types, n_alarms
FROM (
    SELECT alarm_date, card_id, count(DISTINCT alarm_type) AS n_types, count(*) AS n_alarms
    FROM $delivered_alarms
    GROUP BY alarm_date, card_id
)
LEFT JOIN card_profiles USING (card_id)
QUALIFY review_rank <= 10
