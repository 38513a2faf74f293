-- uses: weekly_sales
WITH items AS (
    SELECT market, unified_category, product_key,
           sum(sales_cy)::DECIMAL(22, 2) AS sales_cy, sum(sales_py)::DECIMAL(22, 2) AS sales_py
    FROM weekly_sales
    WHERE product_key IS NOT NULL
    GROUP BY ALL
)
SELECT market, unified_category, product_key,
       (row_number() OVER (shelf ORDER BY sales_cy DESC, product_key))::INT AS rank_cy,
       if(sales_py > 0, row_number() OVER (shelf ORDER BY sales_py DESC, product_key), NULL)::INT AS rank_py,
       sales_cy, sales_py
FROM items
WINDOW shelf AS (PARTITION BY market, unified_category)
QUALIFY sales_cy > 0 AND rank_cy <= 10
