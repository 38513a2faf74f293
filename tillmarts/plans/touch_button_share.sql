-- uses: weekly_sales
SELECT *, if(sales_cy = 0, 0, tb_sales_cy::DOUBLE / sales_cy::DOUBLE) AS tb_prcnt_cy,
          if(sales_py = 0, 0, tb_sales_py::DOUBLE / sales_py::DOUBLE) AS tb_prcnt_py
FROM (
    SELECT site_number, week_end_date, unified_category, unified_sub_category,
           sum(units_cy)::BIGINT AS units_cy, sum(units_py)::DECIMAL(22, 3) AS units_py,
           sum(sales_cy)::DECIMAL(22, 2) AS sales_cy, sum(sales_py)::DECIMAL(22, 2) AS sales_py,
           sum(if(contains(item_desc, 'TB LIQUOR'), sales_cy, 0))::DECIMAL(22, 2) AS tb_sales_cy,
           sum(if(contains(item_desc, 'TB LIQUOR'), sales_py, 0))::DECIMAL(22, 2) AS tb_sales_py
    FROM weekly_sales
    GROUP BY ALL
)
