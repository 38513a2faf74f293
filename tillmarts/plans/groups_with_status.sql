-- uses: touch_button_share, same_site_status
SELECT t.*, coalesce(s.same_site, 'exclude') AS same_site
FROM touch_button_share t
LEFT JOIN same_site_status s
       ON s.site_number IS NOT DISTINCT FROM t.site_number
      AND s.week_end_date IS NOT DISTINCT FROM t.week_end_date
      AND s.unified_category = t.unified_category
      AND s.unified_sub_category IS NOT DISTINCT FROM t.unified_sub_category
