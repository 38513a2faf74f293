-- uses: whole_scoped_lines
WITH sold AS (
    SELECT market, unified_category, product_key, site_number, single_units
    FROM whole_scoped_lines
    WHERE in_cy AND market IS NOT NULL AND site_number IS NOT NULL AND product_key IS NOT NULL AND single_units > 0
), sites AS (
    SELECT *, count(*) OVER (PARTITION BY market, unified_category) AS category_sites
    FROM (SELECT DISTINCT market, unified_category, site_number FROM sold)
), products AS (
    SELECT market, unified_category, product_key,
           count(DISTINCT site_number) AS product_sites, sum(single_units) AS units
    FROM sold
    GROUP BY ALL
)
SELECT market, unified_category, product_key, site_number, category_sites, product_sites,
       units / product_sites AS expected_units
FROM products
JOIN sites USING (market, unified_category)
ANTI JOIN sold USING (market, unified_category, product_key, site_number)
WHERE product_sites >= 3 AND 2 * product_sites >= category_sites
