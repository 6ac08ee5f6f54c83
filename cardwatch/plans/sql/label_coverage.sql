WITH anomalies AS (
    SELECT seq,
           coalesce(nullif(translate(trim(anomaly_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                     'abcdefghijklmnopqrstuvwxyz'), ''), 'unknown') AS scenario,
           count(*) OVER (PARTITION BY scenario) AS n_of_scenario
    FROM $valid_payments
    WHERE anomaly
)
SELECT scenario, coalesce(alarm_type, 'none') AS alarm_type, count(DISTINCT p.seq) AS n_payments,
       n_payments / n_of_scenario AS share_of_scenario
FROM anomalies p
LEFT JOIN $all_alarms ON payment_seq = p.seq
GROUP BY scenario, alarm_type, n_of_scenario
