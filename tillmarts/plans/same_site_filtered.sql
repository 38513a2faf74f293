-- uses: sales_cy_py_combined, same_site_status
SELECT *
FROM sales_cy_py_combined
SEMI JOIN same_site_status USING (site_number, week_end_date, unified_sub_category)
