WITH RECURSIVE visits AS (
    SELECT DISTINCT card_id, spot_lat, spot_lon, floor(us / 3600e6) AS clock_hour
    FROM $mapped_payments
    WHERE anomaly
), links AS (
    SELECT DISTINCT a.card_id, b.card_id AS other
    FROM visits a JOIN visits b USING (spot_lat, spot_lon, clock_hour)
    WHERE a.card_id <> b.card_id
), reached AS (
    SELECT card_id, other FROM links
    UNION
    SELECT reached.card_id, links.other FROM reached JOIN links ON links.card_id = reached.other
)
SELECT card_id, min(other) AS ring_id, count(*) AS ring_size
FROM reached
GROUP BY card_id
