-- uses: groups_with_status, whole_scoped_lines, fiscal_calendar
WITH singles AS (
    SELECT site_number, c.week_end_date, unified_category, unified_sub_category, sum(single_units) AS single_units
    FROM whole_scoped_lines l
    JOIN fiscal_calendar c ON c.business_date = l.business_date + 364
    WHERE in_py
    GROUP BY ALL
)
SELECT g.unified_category, same_site AS reported_status,
       CASE WHEN units_cy = 0 THEN 'PY Only' WHEN single_units <> 0 THEN 'Same Site' ELSE 'CY Only' END
           AS restated_status,
       count(*) AS group_count, sum(units_cy)::BIGINT AS units_cy, sum(units_py)::DECIMAL(22, 3) AS units_py,
       sum(coalesce(single_units, 0))::BIGINT AS single_units_py
FROM groups_with_status g
LEFT JOIN singles s
       ON s.site_number IS NOT DISTINCT FROM g.site_number
      AND s.week_end_date IS NOT DISTINCT FROM g.week_end_date
      AND s.unified_category = g.unified_category
      AND s.unified_sub_category IS NOT DISTINCT FROM g.unified_sub_category
WHERE g.unified_category <> 'Liquor'
GROUP BY ALL
