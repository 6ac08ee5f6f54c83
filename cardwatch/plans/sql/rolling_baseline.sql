SELECT w.*,
       coalesce(
           lag(window_mean IGNORE NULLS) OVER (PARTITION BY card_id ORDER BY window_no),
           CASE WHEN isfinite(avg_value) THEN avg_value END) AS baseline
FROM (
    SELECT card_id, window_no, max(seq) AS end_seq,
           CAST(count(*) FILTER (value >= 0) AS INTEGER) AS n_used,
           list_reduce(list(value ORDER BY seq) FILTER (value >= 0), lambda a, b: a + b)
               / n_used AS window_mean
    FROM $window_members
    GROUP BY card_id, window_no
    HAVING count(*) = 20
) w
LEFT JOIN card_profiles USING (card_id)
