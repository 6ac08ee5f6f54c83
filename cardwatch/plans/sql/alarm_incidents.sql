WITH spaced AS (
    SELECT *, us - lag(us) OVER (PARTITION BY card_id ORDER BY us, alarm_seq) AS gap
    FROM $delivered_alarms
), numbered AS (
    SELECT *, count(*) FILTER (gap > 3600e6) OVER (PARTITION BY card_id ORDER BY us, alarm_seq)
                  AS incident
    FROM spaced
)
SELECT card_id, min(alarm_time) AS started_at, max(alarm_time) AS ended_at, count(*) AS n_alarms,
       first(alarm_type ORDER BY us, alarm_seq) AS first_type,
       list_sort(list_distinct(list(alarm_type))) AS alarm_types
FROM numbered
GROUP BY card_id, incident
