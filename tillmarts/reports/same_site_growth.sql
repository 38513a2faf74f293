-- uses: weekly_sales, same_site_status
SELECT *, if(sales_py > 0, (sales_cy - sales_py)::DOUBLE / sales_py::DOUBLE, NULL) AS growth,
       if(same_sales_py > 0, (same_sales_cy - same_sales_py)::DOUBLE / same_sales_py::DOUBLE, NULL) AS same_site_growth
FROM (
    SELECT business_unit, unified_category,
           sum(sales_cy)::DECIMAL(22, 2) AS sales_cy, sum(sales_py)::DECIMAL(22, 2) AS sales_py,
           sum(if(same_site = 'Same Site', sales_cy, 0))::DECIMAL(22, 2) AS same_sales_cy,
           sum(if(same_site = 'Same Site', sales_py, 0))::DECIMAL(22, 2) AS same_sales_py,
           sum(if(same_site = 'CY Only', sales_cy - sales_py, 0))::DECIMAL(22, 2) AS cy_only_change,
           sum(if(same_site = 'PY Only', sales_cy - sales_py, 0))::DECIMAL(22, 2) AS py_only_change,
           sum(if(same_site IS NULL, sales_cy - sales_py, 0))::DECIMAL(22, 2) AS unrated_change
    FROM weekly_sales
    LEFT JOIN same_site_status USING (site_number, week_end_date, unified_category, unified_sub_category)
    GROUP BY ALL
)
