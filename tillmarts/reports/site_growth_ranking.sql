-- uses: touch_button_share, same_site_status
WITH sites AS (
    SELECT unified_category, site_number,
           sum(sales_cy)::DECIMAL(22, 2) AS sales_cy, sum(sales_py)::DECIMAL(22, 2) AS sales_py
    FROM touch_button_share
    JOIN same_site_status USING (site_number, week_end_date, unified_category, unified_sub_category)
    WHERE same_site = 'Same Site'
    GROUP BY ALL
), grown AS (
    SELECT *, ((sales_cy - sales_py) * 100)::HUGEINT * 10000 AS gain, (sales_py * 100)::HUGEINT AS base,
           (gain // base - if(gain % base < 0, 1, 0))::BIGINT AS growth_bp
    FROM sites
    WHERE sales_py > 0
)
SELECT * EXCLUDE (gain, base), (rank() OVER by_growth)::INT AS growth_rank,
       (1 + 10 * (rank() OVER by_growth - 1) // count(*) OVER (PARTITION BY unified_category))::INT AS decile
FROM grown
WINDOW by_growth AS (PARTITION BY unified_category ORDER BY growth_bp DESC)
