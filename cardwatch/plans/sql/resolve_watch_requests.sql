SELECT request_id,
       CASE WHEN (r.card_id IS NULL) = (r.user_id IS NULL) THEN 'invalid'
            WHEN r.card_id IS NOT NULL THEN if(c.card_id IS NULL, 'unknown_card', 'ok')
            WHEN u.user_id IS NULL THEN 'unknown_user'
            WHEN u.cards IS NULL THEN 'no_card_list'
            ELSE 'ok' END AS status,
       CASE WHEN status <> 'ok' THEN []
            WHEN r.card_id IS NOT NULL THEN [r.card_id]
            ELSE list_sort(list_distinct(u.cards)) END AS cards,
       if(use_alarms, 2, 1) AS view_mode
FROM watch_requests r
LEFT JOIN card_profiles c ON r.card_id = c.card_id
LEFT JOIN user_profiles u ON r.user_id = u.user_id
