-- uses: weekly_sales
SELECT site_number, business_unit, week_end_date, unified_category,
       sum(units_cy)::BIGINT AS units_cy, sum(units_py)::DECIMAL(22, 3) AS units_py,
       sum(sales_cy)::DECIMAL(22, 2) AS sales_cy, sum(sales_py)::DECIMAL(22, 2) AS sales_py
FROM weekly_sales
GROUP BY ALL
