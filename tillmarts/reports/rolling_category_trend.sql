-- uses: weekly_sales
WITH weeks AS (
    SELECT business_unit, unified_category, week_end_date,
           sum(sales_cy)::DECIMAL(22, 2) AS sales_cy, sum(sales_py)::DECIMAL(22, 2) AS sales_py
    FROM weekly_sales
    GROUP BY ALL
), spans AS (
    SELECT w.*,
           (sum(e.sales_cy) FILTER (w.week_end_date - e.week_end_date <= 27))::DECIMAL(22, 2) AS sales_cy_4wk,
           (sum(e.sales_py) FILTER (w.week_end_date - e.week_end_date <= 27))::DECIMAL(22, 2) AS sales_py_4wk,
           sum(e.sales_cy)::DECIMAL(22, 2) AS sales_cy_13wk, sum(e.sales_py)::DECIMAL(22, 2) AS sales_py_13wk
    FROM weeks w
    JOIN weeks e USING (business_unit, unified_category)
    WHERE w.week_end_date - e.week_end_date BETWEEN 0 AND 90
    GROUP BY ALL
)
SELECT *, if(sales_py_13wk > 0, (sales_cy_13wk - sales_py_13wk)::DOUBLE / sales_py_13wk::DOUBLE, NULL) AS growth_13wk
FROM spans
