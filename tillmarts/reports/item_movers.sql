-- uses: weekly_sales, same_site_status
WITH products AS (
    SELECT unified_category, product_key, if(sum(sales_cy - sales_py) > 0, 'gain', 'loss') AS direction,
           sum(sales_cy)::DECIMAL(22, 2) AS sales_cy, sum(sales_py)::DECIMAL(22, 2) AS sales_py,
           sum(sales_cy - sales_py)::DECIMAL(22, 2) AS sales_change
    FROM weekly_sales
    JOIN same_site_status USING (site_number, week_end_date, unified_category, unified_sub_category)
    WHERE same_site = 'Same Site' AND product_key IS NOT NULL
    GROUP BY unified_category, product_key
)
SELECT unified_category, product_key, direction,
       (row_number() OVER (PARTITION BY unified_category, direction ORDER BY abs(sales_change) DESC, product_key))::INT
           AS mover_rank,
       sales_cy, sales_py, sales_change
FROM products
WHERE sales_change <> 0
QUALIFY mover_rank <= 10
