-- uses: weekly_sales
SELECT *, if(sales_py > 0, (sales_cy - sales_py)::DOUBLE / sales_py::DOUBLE, NULL) AS growth
FROM (
    SELECT unified_category, depth, if(depth >= 1, s.country, NULL) AS country,
           if(depth >= 2, s.business_unit, NULL) AS business_unit, if(depth >= 3, s.market, NULL) AS market,
           if(depth >= 4, s.site_number, NULL) AS site_number,
           sum(sales_cy)::DECIMAL(22, 2) AS sales_cy, sum(sales_py)::DECIMAL(22, 2) AS sales_py,
           count(DISTINCT s.site_number) AS site_count
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS depth FROM weekly_sales) s
    GROUP BY ALL
)
