WITH days AS (
    SELECT region, unified_category, business_date, count(*) AS line_count,
           sum(coalesce(sales_usd, 0))::DECIMAL(22, 2) AS day_sales
    FROM pos_lines
    WHERE business_date IS NOT NULL
    GROUP BY ALL
)
SELECT d.*, ly.day_sales AS day_sales_ly,
       if(ly.day_sales > 0, (d.day_sales - ly.day_sales)::DOUBLE / ly.day_sales::DOUBLE, NULL) AS growth
FROM days d
LEFT JOIN days ly
       ON ly.region IS NOT DISTINCT FROM d.region
      AND ly.unified_category IS NOT DISTINCT FROM d.unified_category
      AND ly.business_date = d.business_date - 364
