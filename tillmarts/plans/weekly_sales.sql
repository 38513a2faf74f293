-- uses: sales_cy_py_combined
SELECT * REPLACE (coalesce(units_cy, 0) AS units_cy, coalesce(units_py, 0) AS units_py,
                  coalesce(sales_cy, 0) AS sales_cy, coalesce(sales_py, 0) AS sales_py)
FROM sales_cy_py_combined
