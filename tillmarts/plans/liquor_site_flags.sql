-- uses: touch_button_share
SELECT site_number, week_end_date, unified_sub_category, sales_cy, sales_py, tb_prcnt_cy, tb_prcnt_py,
       (sales_cy > 0 AND if(sales_cy >= 100, 4 * tb_sales_cy <= 3 * sales_cy, 5 * tb_sales_cy < sales_cy))::INT
           AS liquor_site_cy,
       (sales_py > 0 AND if(sales_py >= 100, 4 * tb_sales_py <= 3 * sales_py, 5 * tb_sales_py < sales_py))::INT
           AS liquor_site_py
FROM touch_button_share
WHERE unified_category = 'Liquor'
