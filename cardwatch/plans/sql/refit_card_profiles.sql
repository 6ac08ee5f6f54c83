SELECT f.*, CASE WHEN isfinite(c.avg_value) THEN c.avg_value END AS stored_avg,
       f.avg_value / nullif(stored_avg, 0) AS drift_ratio
FROM (
    SELECT card_id, count(*) AS n_payments, avg(value) AS avg_value, stddev_samp(value) AS std_dev
    FROM $valid_payments
    WHERE value >= 0 AND anomaly IS NOT TRUE
    GROUP BY card_id
    HAVING count(*) >= 2
) f
LEFT JOIN card_profiles c USING (card_id)
