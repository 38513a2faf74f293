WITH lines AS (
    SELECT site_number, business_date, coalesce(sales_usd, 0) AS amount, ($cy_end - business_date) // 7 AS weeks_back
    FROM pos_lines
    WHERE site_number IS NOT NULL AND business_date BETWEEN $cy_end - 62 AND $cy_end
), sites AS (
    SELECT site_number, max(business_date) AS last_date,
           nullif(count(DISTINCT weeks_back) FILTER (weeks_back > 0), 0) AS earlier_weeks,
           count(DISTINCT business_date) FILTER (weeks_back = 0) AS week_days,
           count(DISTINCT business_date) FILTER (weeks_back > 0) / earlier_weeks AS usual_days,
           sum(if(weeks_back = 0, amount, 0))::DECIMAL(22, 2) AS week_sales,
           sum(if(weeks_back > 0, amount, 0))::DOUBLE / earlier_weeks AS usual_sales
    FROM lines
    GROUP BY site_number
)
SELECT * EXCLUDE (earlier_weeks),
       CASE WHEN week_days = 0 THEN 'silent' WHEN 2 * week_days < usual_days THEN 'thin' ELSE 'complete' END AS verdict
FROM sites
