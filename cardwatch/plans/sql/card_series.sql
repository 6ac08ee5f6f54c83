SELECT seq, card_id, ts, value, available_limit,
       if(anomaly, 'anomaly', 'normal') AS series, if(anomaly, 1, 0) AS flag,
       if(anomaly, anomaly_type, NULL) AS note, n AS point_no,
       row_number() OVER (PARTITION BY card_id, anomaly IS TRUE ORDER BY seq) AS series_point_no
FROM $numbered_payments
