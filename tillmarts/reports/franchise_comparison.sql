-- uses: weekly_sales, franchise_sites
SELECT *, sales_cy::DOUBLE / site_count AS sales_per_site,
       if(sales_py > 0, (sales_cy - sales_py)::DOUBLE / sales_py::DOUBLE, NULL) AS growth
FROM (
    SELECT grouping(franchise_flag, country, unified_category)::INT AS totalled,
           franchise_flag, country, unified_category,
           count(DISTINCT site_number) AS site_count,
           sum(sales_cy)::DECIMAL(22, 2) AS sales_cy, sum(sales_py)::DECIMAL(22, 2) AS sales_py
    FROM (
        SELECT *, if(site_number IN (SELECT site_number FROM franchise_sites), 'Y', 'N') AS franchise_flag
        FROM weekly_sales
        WHERE site_number IS NOT NULL
    )
    GROUP BY CUBE (franchise_flag, country, unified_category)
    HAVING count(*) > 0
)
