-- uses: sales_current_year, sales_prior_year_aligned
SELECT * EXCLUDE (units_cy, sales_cy), 'CY' AS period, units_cy, 0 AS units_py, sales_cy, 0 AS sales_py
FROM sales_current_year
UNION ALL
SELECT * EXCLUDE (units_py, sales_py), 'PY', 0, units_py, 0, sales_py
FROM sales_prior_year_aligned
