SELECT card_id, CAST(floor(latitude * 10) AS INTEGER) AS cell_lat,
       CAST(floor(longitude * 10) AS INTEGER) AS cell_lon, count(*) AS n_payments
FROM $mapped_payments
GROUP BY ALL
