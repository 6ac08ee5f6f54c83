WITH remembered AS (
    SELECT seq, card_id,
           list_sort(max(us, 5) OVER (PARTITION BY card_id ORDER BY seq NULLS FIRST)) AS times
    FROM (
        SELECT seq, card_id, us FROM $valid_payments
        UNION ALL
        SELECT NULL, card_id, epoch_us(last_ts) FROM card_profiles WHERE last_ts IS NOT NULL
    )
), paused AS (
    SELECT *, list_filter([2, 3, 4, 5], lambda i: times[i] - times[i - 1] > 2592000e6)[1] AS first
    FROM remembered
    WHERE seq IS NOT NULL
), bursts AS (
    SELECT *, list_filter([3, 4, 5, 6],
                  lambda i: i > first AND (times[i] - times[i - 1] <= 3600e6) IS NOT TRUE)[1] AS beyond
    FROM paused
)
SELECT seq, card_id, 'DormantCardActivity' AS alarm_type,
       make_timestamptz(times[first]) AS alarm_time, alarm_time AS burst_start,
       beyond - first AS transactions_in_burst
FROM bursts
WHERE beyond - first >= 2
