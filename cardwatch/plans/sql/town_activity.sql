WITH nearest AS (
    SELECT seq, card_id, anomaly, town_id,
           2 * 6371 * asin(sqrt(least(1,
               pow(sin(radians(p.latitude - t.latitude) / 2), 2)
               + cos(radians(p.latitude)) * cos(radians(t.latitude))
               * pow(sin(radians(p.longitude - t.longitude) / 2), 2)))) AS km
    FROM $mapped_payments p
    -- Half a degree of latitude is more than 50 km.
    JOIN towns t ON isfinite(t.longitude) AND abs(p.latitude - t.latitude) < 0.5
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY km, town_id) = 1 AND km <= 50
)
SELECT town_id, town_name, count(seq) AS n_payments, count(DISTINCT card_id) AS n_cards,
       count(*) FILTER (anomaly) AS n_anomalies, n_anomalies / nullif(n_payments, 0) AS anomaly_rate
FROM towns
LEFT JOIN nearest USING (town_id)
GROUP BY town_id, town_name
