-- uses: whole_scoped_lines, fiscal_calendar
WITH paid AS (
    FROM whole_scoped_lines WHERE product_key IS NOT NULL AND single_units > 0 AND sales_usd > 0
), this_year AS (
    SELECT unified_category, week_end_date, product_key, sum(sales_usd) AS sales, sum(single_units) AS units
    FROM paid
    WHERE in_cy AND week_end_date IS NOT NULL
    GROUP BY ALL
), last_year AS (
    SELECT unified_category, c.week_end_date, product_key, sum(sales_usd) AS sales, sum(single_units) AS units
    FROM paid p
    JOIN fiscal_calendar c ON c.business_date = p.business_date + 364
    WHERE in_py AND c.week_end_date IS NOT NULL
    GROUP BY ALL
), items AS (
    SELECT unified_category, week_end_date, coalesce(t.sales, 0) AS cy, coalesce(l.sales, 0) AS py,
           ln((t.sales::DOUBLE / t.units) / (l.sales::DOUBLE / l.units)) AS change
    FROM this_year t
    FULL JOIN last_year l USING (unified_category, week_end_date, product_key)
), weeks AS (
    SELECT unified_category, week_end_date, sum(cy)::DECIMAL(22, 2) AS sales_cy, sum(py)::DECIMAL(22, 2) AS sales_py,
           count(change) AS matched_items,
           exp(sum(least(cy, py)::DOUBLE * change) / sum(least(cy, py))::DOUBLE) AS price_index
    FROM items
    GROUP BY ALL
)
SELECT *, sales_cy::DOUBLE / sales_py::DOUBLE / price_index - 1 AS real_growth
FROM weeks
