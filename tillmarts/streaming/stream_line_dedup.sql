SELECT DISTINCT line_id, loaded_at, site_number, business_date, product_key, single_units, sales_usd FROM pos_lines
