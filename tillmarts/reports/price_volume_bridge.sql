-- uses: scoped_lines
WITH products AS (
    SELECT business_unit, unified_category, product_key,
           coalesce(sum(single_units) FILTER (in_cy), 0) AS units_cy,
           coalesce(sum(single_units) FILTER (in_py), 0) AS units_py,
           coalesce(sum(sales_usd) FILTER (in_cy), 0) AS cy, coalesce(sum(sales_usd) FILTER (in_py), 0) AS py
    FROM scoped_lines
    GROUP BY ALL
), kinds AS (
    SELECT *,
           CASE WHEN product_key IS NULL THEN 'other'
                WHEN units_cy > 0 AND units_py > 0 THEN 'continuing'
                WHEN units_cy > 0 THEN 'new'
                WHEN units_py > 0 THEN 'lost'
                ELSE 'other' END AS kind,
           (py * 100)::HUGEINT * (units_cy - units_py) AS scaled,
           if(kind = 'continuing', sign(scaled) * ((2 * abs(scaled) + units_py) // (2 * units_py)), 0)::DECIMAL(22, 0)
               * 0.01 AS volume
    FROM products
)
SELECT business_unit, unified_category, sum(cy)::DECIMAL(22, 2) AS sales_cy, sum(py)::DECIMAL(22, 2) AS sales_py,
       sum(volume)::DECIMAL(22, 2) AS volume_effect,
       sum(if(kind = 'continuing', cy - py - volume, 0))::DECIMAL(22, 2) AS price_effect,
       sum(if(kind = 'new', cy - py, 0))::DECIMAL(22, 2) AS new_effect,
       sum(if(kind = 'lost', cy - py, 0))::DECIMAL(22, 2) AS lost_effect,
       sum(if(kind = 'other', cy - py, 0))::DECIMAL(22, 2) AS other_effect
FROM kinds
GROUP BY ALL
