-- uses: weekly_sales, franchise_sites
SELECT site_number, sum(sales_cy)::DECIMAL(22, 2) AS sales_cy, sum(sales_py)::DECIMAL(22, 2) AS sales_py,
       if(site_number IN (SELECT site_number FROM franchise_sites), 'Y', 'N') AS franchise_flag
FROM weekly_sales
GROUP BY site_number
