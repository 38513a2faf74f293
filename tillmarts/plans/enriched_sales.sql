-- uses: sales_cy_py_combined, same_site_status
SELECT c.*, coalesce(b.brand_group, 'Other') AS brand_group,
       coalesce(f.wine_fixture, 'No') AS wine_fixture, coalesce(f.pb_rack, 'No') AS pb_rack,
       coalesce(f.breezer_cooler, 'No') AS breezer_cooler, coalesce(f.standing_cooler, 'No') AS standing_cooler,
       coalesce(f.fixture_group, 'None') AS fixture_group, s.same_site,
       concat_ws('|', c.fiscal_year, c.fiscal_week) AS fiscal_year_week,
       concat_ws('|', c.site_number, c.week_end_date) AS site_week_key
FROM sales_cy_py_combined c
JOIN same_site_status s USING (site_number, week_end_date, unified_sub_category)
LEFT JOIN brand_mapping b ON b.brand_desc = c.brand_desc AND b.country = c.country AND b.category = c.unified_category
LEFT JOIN site_fixtures f ON f.site_number = c.site_number
