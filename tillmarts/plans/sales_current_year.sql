-- uses: whole_scoped_lines
SELECT site_number, country, state, business_unit, region, market, latitude, longitude,
       week_end_date, fiscal_year, fiscal_week,
       unified_department, unified_category, unified_sub_category, department_desc, category_desc, sub_category_desc,
       product_key, concat_ws('||', upc, item_desc) AS item_upc_desc, item_desc, trim(brand, ' ') AS brand,
       manufacturer, size_desc, package_qty, environment_name AS sys_environment_name,
       promotion_key, promotion_id, promotion_desc, promotion_type,
       sum(single_units)::BIGINT AS units_cy, sum(sales_usd)::DECIMAL(22, 2) AS sales_cy
FROM whole_scoped_lines
WHERE in_cy
GROUP BY ALL
