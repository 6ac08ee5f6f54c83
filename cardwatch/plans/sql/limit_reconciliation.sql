SELECT seq, card_id, ts, value, available_limit,
       lag(seq) OVER by_time AS previous_seq, lag(available_limit) OVER by_time AS previous_limit,
       available_limit - previous_limit + value AS unexplained
FROM $stream_drop_resends
WINDOW by_time AS (PARTITION BY card_id ORDER BY ts, seq)
QUALIFY abs(unexplained) > 0.015
