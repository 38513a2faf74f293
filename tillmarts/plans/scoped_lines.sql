-- uses: whole_scoped_lines
SELECT line_id, loaded_at, site_number, region, business_unit, business_date, unified_category, product_key,
       single_units, sales_usd, in_cy, in_py
FROM whole_scoped_lines
