SELECT CASE topic WHEN 'Transactions' THEN 'payments' WHEN 'Alarms' THEN 'alarms' ELSE 'other' END
           AS route,
       CAST(make_timestamp(epoch_us(appended_at)) AS DATE) AS log_date,
       count(*) AS n_messages, count(*) - count(payload) AS n_null,
       CAST(coalesce(sum(strlen(payload)), 0) AS BIGINT) AS payload_bytes,
       min(msg_seq) AS first_seq, max(msg_seq) AS last_seq
FROM topic_messages
GROUP BY route, log_date
