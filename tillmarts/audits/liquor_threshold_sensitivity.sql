-- uses: touch_button_share
WITH rules AS (
    SELECT 'Liquor' AS unified_category, [10, 20, 30][n // 9 + 1] AS low_pct, [50, 75, 90][n // 3 % 3 + 1] AS high_pct,
           [50, 100, 200][n % 3 + 1] AS min_sales
    FROM range(27) numbers(n)
), rated AS (
    SELECT *,
           sales_cy > 0 AND (100 * tb_sales_cy < low_pct * sales_cy
                             OR 100 * tb_sales_cy <= high_pct * sales_cy AND sales_cy >= min_sales) AS this_year,
           sales_py > 0 AND (100 * tb_sales_py < low_pct * sales_py
                             OR 100 * tb_sales_py <= high_pct * sales_py AND sales_py >= min_sales) AS last_year
    FROM rules
    LEFT JOIN touch_button_share USING (unified_category)
)
SELECT low_pct, high_pct, min_sales,
       count(*) FILTER (this_year AND last_year) AS same_site_groups,
       count(*) FILTER (this_year AND NOT last_year) AS cy_only_groups,
       count(*) FILTER (NOT this_year AND last_year) AS py_only_groups,
       count(*) FILTER (NOT this_year AND NOT last_year) AS excluded_groups,
       sum(if(this_year AND last_year, sales_cy, 0))::DECIMAL(22, 2) AS same_sales_cy,
       sum(if(this_year AND last_year, sales_py, 0))::DECIMAL(22, 2) AS same_sales_py
FROM rated
GROUP BY ALL
