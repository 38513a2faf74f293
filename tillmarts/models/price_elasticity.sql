WITH centred AS (
    SELECT unified_category, product_key,
           ln(sales_usd::DOUBLE / single_units) - avg(ln(sales_usd::DOUBLE / single_units)) OVER item AS x,
           ln(single_units) - avg(ln(single_units)) OVER item AS y
    FROM pos_lines
    WHERE unified_category IS NOT NULL AND product_key IS NOT NULL AND single_units > 0 AND sales_usd > 0
    WINDOW item AS (PARTITION BY unified_category, product_key)
)
SELECT unified_category, count(*) AS line_count, count(DISTINCT product_key) AS product_count,
       CASE WHEN sum(x * x) < 1e-6 THEN NULL
            WHEN abs(sum(x * y) / sum(x * x)) < 1e-6 THEN 0
            ELSE sum(x * y) / sum(x * x) END AS elasticity
FROM centred
GROUP BY ALL
