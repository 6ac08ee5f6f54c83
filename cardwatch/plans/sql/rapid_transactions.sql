SELECT seq, card_id, 'RapidTransactions' AS alarm_type, ts AS alarm_time,
       previous.ts AS previous_transaction_time, ts AS current_transaction_time
FROM $payment_pairs
WHERE seconds < 10
