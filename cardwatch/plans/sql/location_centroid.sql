SELECT card_id, count(*) AS n_payments, avg(latitude) AS centre_lat, avg(longitude) AS centre_lon
FROM $valid_payments
GROUP BY card_id
