-- uses: sales_current_year
WITH items AS (
    SELECT business_unit, unified_category, product_key, sum(sales_cy)::DECIMAL(22, 2) AS sales_cy
    FROM sales_current_year
    WHERE product_key IS NOT NULL
    GROUP BY ALL
    HAVING sum(sales_cy) > 0
)
SELECT *, (row_number() OVER ranked)::INT AS sales_rank,
       (sum(sales_cy) OVER ranked)::DOUBLE / (sum(sales_cy) OVER shelf)::DOUBLE AS cumulative_share,
       CASE WHEN sum(sales_cy) OVER ranked - sales_cy < 0.80 * sum(sales_cy) OVER shelf THEN 'A'
            WHEN sum(sales_cy) OVER ranked - sales_cy < 0.95 * sum(sales_cy) OVER shelf THEN 'B'
            ELSE 'C' END AS abc_class
FROM items
WINDOW shelf AS (PARTITION BY business_unit, unified_category),
       ranked AS (PARTITION BY business_unit, unified_category ORDER BY sales_cy DESC, product_key)
