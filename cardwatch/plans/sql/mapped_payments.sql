-- The valid payments whose coordinates are in range, with their 0.01-degree spot.
SELECT *,
       CAST(floor(latitude * 100) AS INTEGER) AS spot_lat,
       CAST(floor(longitude * 100) AS INTEGER) AS spot_lon
FROM $valid_payments
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
