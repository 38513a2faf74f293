WITH weeks AS (
    SELECT site_number, unified_category, week_end_date, sum(sales_usd)::DECIMAL(22, 2) AS week_sales
    FROM pos_lines
    WHERE site_number IS NOT NULL AND unified_category IS NOT NULL AND week_end_date IS NOT NULL
      AND sales_usd IS NOT NULL
    GROUP BY ALL
), centred AS (
    SELECT *, quantile_disc(week_sales, 0.5) OVER series AS median_sales
    FROM weeks
    WINDOW series AS (PARTITION BY site_number, unified_category)
    QUALIFY count(*) OVER series >= 13
)
SELECT *, (quantile_disc(abs(week_sales - median_sales), 0.5) OVER series)::DECIMAL(22, 2) AS median_deviation,
       if(week_sales > median_sales, 'high', 'low') AS direction
FROM centred
WINDOW series AS (PARTITION BY site_number, unified_category)
QUALIFY median_deviation > 0 AND abs(week_sales - median_sales) > 5 * median_deviation
