SELECT seq, alarm_type, card_id, alarm_time, value, card_limit
FROM ($negative_transaction UNION ALL BY NAME $very_high_value UNION ALL BY NAME $limit_exceeded)
