WITH prices AS (
    SELECT site_number, product_key, business_date,
           ((((sales_usd * 200)::HUGEINT + single_units) // (2 * single_units::HUGEINT))::BIGINT * 0.01)::DECIMAL(12, 2)
               AS price,
           count(*) AS lines
    FROM pos_lines
    WHERE site_number IS NOT NULL AND product_key IS NOT NULL AND business_date IS NOT NULL
      AND promotion_key IS NULL AND single_units > 0 AND sales_usd > 0
    GROUP BY ALL
), days AS (
    SELECT *
    FROM prices
    QUALIFY row_number() OVER (PARTITION BY site_number, product_key, business_date ORDER BY lines DESC, price) = 1
)
SELECT site_number, product_key, business_date, lag(business_date) OVER w AS previous_date,
       lag(price) OVER w AS old_price, price AS new_price
FROM days
WINDOW w AS (PARTITION BY site_number, product_key ORDER BY business_date)
QUALIFY old_price <> new_price
