SELECT alarm_type, count(payment_seq) AS n_alarms, count(DISTINCT payment_seq) AS n_flagged,
       count(DISTINCT payment_seq) FILTER (anomaly) AS n_true,
       count(DISTINCT payment_seq) FILTER (NOT anomaly) AS n_false,
       n_true / nullif(n_true + n_false, 0) AS rule_precision,
       n_true / (SELECT nullif(count(*), 0) FROM $valid_payments WHERE anomaly) AS rule_recall
FROM (
    SELECT unnest([
        'NegativeTransaction', 'VeryHighValue', 'LimitExceeded', 'RapidTransactions',
        'PinAvoidance', 'ImpossibleTravel', 'ManyTransactionsNoPin',
        'TransactionTenTimesTheAverage', 'DormantCardActivity', 'MultiCardDistance'
    ]) AS alarm_type
)
LEFT JOIN $all_alarms USING (alarm_type)
LEFT JOIN payments ON payments.seq = payment_seq
GROUP BY alarm_type
