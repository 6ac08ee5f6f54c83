WITH RECURSIVE ties AS (
    SELECT card_id, spot_lat, spot_lon,
           count(*) OVER (PARTITION BY card_id) AS n_spots,
           count(*) OVER (PARTITION BY spot_lat, spot_lon) AS n_cards
    FROM $mapped_payments
    GROUP BY card_id, spot_lat, spot_lon
), cards AS (
    SELECT card_id, bool_or(anomaly IS TRUE) AS is_source,
           if(is_source, 1 / count(*) OVER (PARTITION BY is_source), 0) AS start
    FROM $mapped_payments
    GROUP BY card_id
), scores AS (
    SELECT 0 AS step, card_id, start AS risk FROM cards
    UNION ALL
    SELECT step + 1, card_id, 0.15 * start + 0.85 * sum(at_spot / n_cards)
    FROM (
        SELECT *, sum(risk / n_spots) OVER (PARTITION BY spot_lat, spot_lon) AS at_spot
        FROM scores JOIN ties USING (card_id)
    )
    JOIN cards USING (card_id)
    WHERE step < 10
    GROUP BY step, card_id, start
)
SELECT card_id, is_source, risk
FROM scores JOIN cards USING (card_id)
WHERE step = 10
