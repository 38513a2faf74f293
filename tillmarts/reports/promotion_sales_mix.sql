-- uses: weekly_sales
WITH kinds AS (
    SELECT business_unit, unified_category, promotion_key IS NOT NULL AS promoted,
           if(promotion_key IS NOT NULL, s.promotion_type, NULL) AS promotion_type,
           sum(s.sales_cy)::DECIMAL(22, 2) AS sales_cy, sum(s.sales_py)::DECIMAL(22, 2) AS sales_py,
           count(DISTINCT promotion_key) FILTER (s.sales_cy > 0) AS promotions_cy,
           count(DISTINCT promotion_key) FILTER (s.sales_py > 0) AS promotions_py
    FROM weekly_sales s
    GROUP BY ALL
)
SELECT *, if(sum(sales_cy) OVER w > 0, sales_cy::DOUBLE / (sum(sales_cy) OVER w)::DOUBLE, NULL) AS share_cy,
          if(sum(sales_py) OVER w > 0, sales_py::DOUBLE / (sum(sales_py) OVER w)::DOUBLE, NULL) AS share_py
FROM kinds
WINDOW w AS (PARTITION BY business_unit, unified_category)
