SELECT end_seq AS seq, m.seq AS payment_seq, card_id,
       'TransactionTenTimesTheAverage' AS alarm_type, ts AS alarm_time, value, baseline AS average
FROM $rolling_baseline w
JOIN $window_members m USING (card_id, window_no)
WHERE value >= 10 * baseline
