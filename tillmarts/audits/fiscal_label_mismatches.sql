-- uses: labelled_days
SELECT l.business_date, l.week_end_date, l.fiscal_year, l.fiscal_week,
       CASE WHEN c.business_date IS NULL THEN 'no_calendar'
            WHEN l.week_end_date IS DISTINCT FROM c.week_end_date THEN 'week_end'
            WHEN l.fiscal_year IS DISTINCT FROM c.fiscal_year
              OR l.fiscal_week IS DISTINCT FROM c.fiscal_week THEN 'label'
       END AS problem,
       c.week_end_date AS calendar_week_end, c.fiscal_year AS calendar_year, c.fiscal_week AS calendar_week,
       count(*) AS line_count, sum(coalesce(sales_usd, 0))::DECIMAL(22, 2) AS amount
FROM pos_lines l
LEFT JOIN labelled_days c ON c.business_date = l.business_date
WHERE l.business_date IS NOT NULL AND problem IS NOT NULL
GROUP BY ALL
