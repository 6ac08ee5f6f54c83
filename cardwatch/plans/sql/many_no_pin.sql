SELECT seq, card_id, 'ManyTransactionsNoPin' AS alarm_type, ts AS alarm_time, low_count
FROM $payment_blocks
WHERE low_count >= 5
