-- uses: site_week_spine, weekly_sales
SELECT *, sales_cy::DOUBLE / active_sites AS avg_sales_cy, sales_py::DOUBLE / active_sites AS avg_sales_py
FROM (
    SELECT week_end_date, unified_category, count(*) AS active_sites,
           count(*) FILTER (cy > 0) AS selling_sites_cy, count(*) FILTER (py > 0) AS selling_sites_py,
           sum(coalesce(cy, 0))::DECIMAL(22, 2) AS sales_cy, sum(coalesce(py, 0))::DECIMAL(22, 2) AS sales_py
    FROM site_week_spine
    LEFT JOIN (
        SELECT site_number, week_end_date, unified_category, sum(sales_cy) AS cy, sum(sales_py) AS py
        FROM weekly_sales
        GROUP BY ALL
    ) USING (site_number, week_end_date, unified_category)
    GROUP BY ALL
)
