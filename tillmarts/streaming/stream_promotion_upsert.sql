SELECT promotion_key,
       last(promotion_id ORDER BY loaded_at, line_id) FILTER (promotion_id IS NOT NULL) AS promotion_id,
       last(promotion_desc ORDER BY loaded_at, line_id) FILTER (promotion_desc IS NOT NULL) AS promotion_desc,
       last(promotion_type ORDER BY loaded_at, line_id) FILTER (promotion_type IS NOT NULL) AS promotion_type,
       min(business_date) AS first_date, max(business_date) AS last_date, min(loaded_at) AS first_loaded_at
FROM pos_lines
WHERE promotion_key IS NOT NULL
GROUP BY promotion_key
