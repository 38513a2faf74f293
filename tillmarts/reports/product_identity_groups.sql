WITH RECURSIVE codes AS (
    SELECT DISTINCT product_key, nullif(upc, '') AS upc FROM pos_lines WHERE product_key IS NOT NULL
), reached(product_key, other_key) AS (
    SELECT product_key, product_key FROM codes
    UNION
    SELECT r.product_key, b.product_key
    FROM reached r
    JOIN codes a ON a.product_key = r.other_key
    JOIN codes b ON b.upc = a.upc
)
SELECT r.product_key, min(other_key) AS master_key, count(DISTINCT other_key) AS group_size,
       count(DISTINCT upc) AS upc_count
FROM reached r
JOIN codes c ON c.product_key = r.other_key
GROUP BY ALL
