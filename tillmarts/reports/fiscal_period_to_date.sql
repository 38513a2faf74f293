-- uses: labelled_days
WITH weeks AS (
    SELECT region, unified_category, c.fiscal_year, c.fiscal_period, c.fiscal_week,
           sum(coalesce(sales_usd, 0))::DECIMAL(22, 2) AS week_sales
    FROM pos_lines
    JOIN labelled_days c USING (business_date)
    WHERE c.fiscal_year IS NOT NULL AND c.fiscal_period IS NOT NULL AND c.fiscal_week IS NOT NULL
    GROUP BY ALL
)
SELECT w.*,
       (sum(e.week_sales) FILTER (e.fiscal_year = w.fiscal_year AND e.fiscal_period = w.fiscal_period))::DECIMAL(22, 2)
           AS period_to_date,
       (sum(e.week_sales) FILTER (e.fiscal_year = w.fiscal_year))::DECIMAL(22, 2) AS year_to_date,
       (sum(e.week_sales) FILTER (e.fiscal_year = w.fiscal_year::BIGINT - 1))::DECIMAL(22, 2) AS prior_year_to_date
FROM weeks w
JOIN weeks e
  ON e.region IS NOT DISTINCT FROM w.region AND e.unified_category IS NOT DISTINCT FROM w.unified_category
 AND e.fiscal_week <= w.fiscal_week
GROUP BY ALL
