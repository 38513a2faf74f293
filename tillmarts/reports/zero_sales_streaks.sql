-- uses: site_week_spine, sales_current_year
WITH weeks AS (
    SELECT site_number, unified_category, week_end_date, selling,
           count(selling) OVER (PARTITION BY site_number, unified_category ORDER BY week_end_date) AS sold_so_far,
           count(selling) OVER (PARTITION BY site_number, unified_category) AS sold_in_all
    FROM site_week_spine
    LEFT JOIN (
        SELECT DISTINCT site_number, week_end_date, unified_category, true AS selling
        FROM sales_current_year
        WHERE units_cy > 0
    ) USING (site_number, week_end_date, unified_category)
)
SELECT site_number, unified_category, min(week_end_date) AS first_week, max(week_end_date) AS last_week,
       count(*)::INT AS idle_weeks, sold_so_far < sold_in_all AS resumed
FROM weeks
WHERE selling IS NULL AND sold_so_far > 0
GROUP BY site_number, unified_category, sold_so_far, sold_in_all
HAVING count(*) >= 3
