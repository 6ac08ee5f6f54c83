SELECT seq, card_id,
       concat_ws(',',
           CASE WHEN ts IS NULL THEN 'ts' END,
           CASE WHEN isfinite(value) IS NOT TRUE THEN 'value' END,
           CASE WHEN card_id IS NULL THEN 'card_id' END,
           CASE WHEN user_id IS NULL THEN 'user_id' END,
           CASE WHEN isfinite(available_limit) IS NOT TRUE THEN 'available_limit' END,
           CASE WHEN isfinite(latitude) IS NOT TRUE THEN 'latitude' END,
           CASE WHEN isfinite(longitude) IS NOT TRUE THEN 'longitude' END) AS bad_fields
FROM payments
WHERE bad_fields <> ''
