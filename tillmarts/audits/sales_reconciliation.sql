-- uses: age_restricted_lines, scoped_lines, fiscal_calendar, same_site_status
WITH periods AS (
    SELECT *, 'CY' AS period, week_end_date AS week, true AS has_day
    FROM pos_lines
    WHERE business_date BETWEEN $cy_start AND $cy_end
    UNION ALL
    SELECT l.*, 'PY', c.week_end_date, c.business_date IS NOT NULL
    FROM pos_lines l
    LEFT JOIN fiscal_calendar c ON c.business_date = l.business_date + 364
    WHERE l.business_date BETWEEN $py_start AND $py_end
    UNION ALL
    SELECT *, 'none', NULL, false
    FROM pos_lines
    WHERE business_date IS NULL OR business_date NOT BETWEEN $py_start AND $cy_end
), outcomes AS (
    SELECT period, sales_usd,
           CASE WHEN period = 'none' THEN 'outside_window'
                WHEN NOT EXISTS (FROM age_restricted_lines a WHERE a.line_id = p.line_id AND a.loaded_at = p.loaded_at)
                    THEN 'other_category'
                WHEN NOT EXISTS (FROM scoped_lines s WHERE s.line_id = p.line_id AND s.loaded_at = p.loaded_at)
                    THEN 'no_business_unit'
                WHEN NOT has_day THEN 'no_calendar_day'
                WHEN NOT EXISTS (
                    FROM same_site_status s
                    WHERE s.site_number = p.site_number AND s.week_end_date = p.week
                      AND s.unified_sub_category = p.unified_sub_category) THEN 'no_status'
                ELSE 'reported' END AS outcome
    FROM periods p
)
SELECT period, outcome, count(*) AS line_count, sum(coalesce(sales_usd, 0))::DECIMAL(22, 2) AS amount
FROM outcomes
GROUP BY ALL
