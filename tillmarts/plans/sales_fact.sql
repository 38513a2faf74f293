-- uses: weekly_sales, same_site_status
SELECT site_number || '|' || week_end_date AS site_week_key, site_number, week_end_date, unified_category,
       unified_sub_category, product_key, promotion_key, same_site,
       sum(units_cy)::BIGINT AS units_cy, sum(units_py)::DECIMAL(22, 3) AS units_py,
       sum(sales_cy)::DECIMAL(22, 2) AS sales_cy, sum(sales_py)::DECIMAL(22, 2) AS sales_py
FROM weekly_sales
JOIN same_site_status USING (site_number, week_end_date, unified_category, unified_sub_category)
GROUP BY ALL
