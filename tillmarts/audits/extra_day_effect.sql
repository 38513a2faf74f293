-- uses: scoped_lines, fiscal_calendar
WITH lines AS (
    SELECT unified_category, business_date, coalesce(sales_usd, 0) AS amount, in_cy,
           in_py AND business_date + 364 IN (SELECT business_date FROM fiscal_calendar) AS counts_in_py
    FROM scoped_lines
), categories AS (
    SELECT unified_category,
           sum(if(in_cy, amount, 0))::DECIMAL(22, 2) AS sales_cy,
           sum(if(counts_in_py, amount, 0))::DECIMAL(22, 2) AS sales_py,
           sum(if(business_date = $cy_start, amount, 0))::DECIMAL(22, 2) AS extra_sales_cy,
           sum(if(counts_in_py AND business_date = $py_start, amount, 0))::DECIMAL(22, 2) AS extra_sales_py
    FROM lines
    WHERE in_cy OR counts_in_py
    GROUP BY ALL
)
SELECT *, if(sales_py > 0, sales_cy::DOUBLE / sales_py::DOUBLE - 1, NULL) AS growth,
       if(sales_py > extra_sales_py,
          (sales_cy - extra_sales_cy)::DOUBLE / (sales_py - extra_sales_py)::DOUBLE - 1, NULL) AS growth_52wk
FROM categories
