-- uses: scoped_lines, fiscal_calendar
SELECT day AS calendar_date,
       CASE WHEN day NOT IN (SELECT calendar_date FROM calendar_days) THEN 'no_day'
            WHEN day NOT IN (SELECT calendar_date FROM calendar_days JOIN fiscal_weeks USING (fiscal_week_key))
                THEN 'no_week'
            ELSE 'no_period' END AS reason,
       lost_lines, lost_sales
FROM (
    SELECT business_date + 364 AS day, count(*) AS lost_lines, sum(coalesce(sales_usd, 0))::DECIMAL(22, 2) AS lost_sales
    FROM scoped_lines
    WHERE in_py
    GROUP BY ALL
)
WHERE day NOT IN (SELECT business_date FROM fiscal_calendar)
