-- uses: touch_button_share
WITH weeks AS (
    SELECT site_number, week_end_date, sum(sales_cy) AS cy, sum(tb_sales_cy) AS tb_cy, sum(sales_py) AS py,
           sum(tb_sales_py) AS tb_py, cy > 0 AND 5 * tb_cy >= cy AS heavy
    FROM touch_button_share
    WHERE unified_category = 'Liquor' AND site_number IS NOT NULL AND week_end_date IS NOT NULL
    GROUP BY site_number, week_end_date
)
SELECT site_number, count(*) FILTER (cy > 0) AS trading_weeks, count(*) FILTER (heavy) AS heavy_weeks,
       max(week_end_date) FILTER (heavy) AS last_heavy_week,
       sum(tb_cy)::DECIMAL(22, 2) AS tb_sales_cy, sum(cy)::DECIMAL(22, 2) AS sales_cy,
       if(sum(cy) > 0, sum(tb_cy)::DOUBLE / sum(cy)::DOUBLE, NULL) AS tb_prcnt_cy,
       if(sum(py) > 0, sum(tb_py)::DOUBLE / sum(py)::DOUBLE, NULL) AS tb_prcnt_py
FROM weeks
GROUP BY site_number
HAVING heavy_weeks > 0 AND 2 * heavy_weeks >= trading_weeks
