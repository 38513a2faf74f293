-- uses: weekly_sales
SELECT unified_category, brand, manufacturer, brand_desc,
       sum(sales_cy)::DECIMAL(22, 2) AS sales_cy, sum(sales_py)::DECIMAL(22, 2) AS sales_py
FROM weekly_sales
GROUP BY ALL
