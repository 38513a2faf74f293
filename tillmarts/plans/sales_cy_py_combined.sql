-- uses: sales_cy_py_union
SELECT *, if(unified_category = 'Beer', manufacturer, brand) AS brand_desc
FROM (
    SELECT * EXCLUDE (period, units_cy, units_py, sales_cy, sales_py),
           sum(units_cy)::BIGINT AS units_cy, sum(units_py)::DECIMAL(22, 3) AS units_py,
           sum(sales_cy)::DECIMAL(22, 2) AS sales_cy, sum(sales_py)::DECIMAL(22, 2) AS sales_py
    FROM sales_cy_py_union
    GROUP BY ALL
)
