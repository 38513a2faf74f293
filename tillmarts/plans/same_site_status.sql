-- uses: touch_button_share, liquor_site_flags
SELECT site_number, week_end_date, unified_category, unified_sub_category,
       CASE WHEN NOT this_year THEN 'PY Only' WHEN last_year THEN 'Same Site' ELSE 'CY Only' END AS same_site
FROM (
    SELECT site_number, week_end_date, unified_category, unified_sub_category,
           units_cy <> 0 AS this_year, units_py <> 0 AS last_year
    FROM touch_button_share
    WHERE unified_category <> 'Liquor'
    UNION ALL
    SELECT site_number, week_end_date, 'Liquor', unified_sub_category, liquor_site_cy = 1, liquor_site_py = 1
    FROM liquor_site_flags
    WHERE liquor_site_cy + liquor_site_py > 0
)
