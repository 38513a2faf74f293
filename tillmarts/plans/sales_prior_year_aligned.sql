-- uses: whole_scoped_lines, fiscal_calendar
SELECT site_number, country, state, business_unit, region, market, latitude, longitude,
       c.week_end_date, c.fiscal_year, c.fiscal_week,
       unified_department, unified_category, unified_sub_category, department_desc, category_desc, sub_category_desc,
       product_key, concat_ws('||', upc, item_desc) AS item_upc_desc, item_desc, trim(brand, ' ') AS brand,
       manufacturer, size_desc, package_qty, environment_name AS sys_environment_name,
       promotion_key, promotion_id, promotion_desc, promotion_type,
       sum(package_qty)::DECIMAL(22, 3) AS units_py, sum(sales_usd)::DECIMAL(22, 2) AS sales_py
FROM whole_scoped_lines l
JOIN fiscal_calendar c ON c.business_date = l.business_date + 364
WHERE in_py
GROUP BY ALL
