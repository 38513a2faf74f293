-- uses: groups_with_status
SELECT site_number, week_end_date, unified_category, unified_sub_category, same_site, sales_cy, sales_py
FROM groups_with_status
WHERE same_site <> 'exclude'
