-- uses: weekly_sales
WITH grouped AS (
    SELECT *, coalesce((SELECT min(brand_group) FROM brand_mapping b
                        WHERE b.brand_desc = s.brand_desc AND b.country = s.country
                          AND b.category = s.unified_category),
                       'Other') AS brand_group
    FROM weekly_sales s
), summed AS (
    SELECT country, unified_category, brand_group,
           sum(sales_cy)::DECIMAL(22, 2) AS sales_cy, sum(sales_py)::DECIMAL(22, 2) AS sales_py
    FROM grouped
    GROUP BY ALL
)
SELECT *, if(sum(sales_cy) OVER w > 0, sales_cy::DOUBLE / (sum(sales_cy) OVER w)::DOUBLE, NULL) AS share_cy,
          if(sum(sales_py) OVER w > 0, sales_py::DOUBLE / (sum(sales_py) OVER w)::DOUBLE, NULL) AS share_py
FROM summed
WINDOW w AS (PARTITION BY country, unified_category)
