WITH sales AS (
    SELECT *,
           ((((sales_usd * 200)::HUGEINT + single_units) // (2 * single_units::HUGEINT))::BIGINT * 0.01)::DECIMAL(12, 2)
               AS price
    FROM pos_lines
    WHERE product_key IS NOT NULL AND single_units > 0 AND sales_usd > 0
), usual AS (
    SELECT product_key, price AS usual_price
    FROM sales
    WHERE price > 0
    GROUP BY product_key, price
    QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY count(*) DESC, price) = 1
)
SELECT line_id, loaded_at, site_number, business_date, product_key, single_units, sales_usd, usual_price,
       (sales_usd - usual_price * single_units)::DECIMAL(22, 2) AS excess_sales
FROM sales
JOIN usual USING (product_key)
WHERE price >= 30 * usual_price
