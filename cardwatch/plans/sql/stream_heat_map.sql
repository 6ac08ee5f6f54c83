SELECT CAST(floor(latitude * 10) AS INTEGER) AS cell_lat,
       CAST(floor(longitude * 10) AS INTEGER) AS cell_lon,
       count(*) AS n_payments, count(*) FILTER (anomaly) AS n_anomalies, max(ts) AS last_ts
FROM $mapped_payments
GROUP BY ALL
