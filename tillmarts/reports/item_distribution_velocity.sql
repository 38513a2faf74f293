-- uses: scoped_lines
WITH sold AS (
    SELECT *
    FROM scoped_lines
    WHERE business_date >= $cy_end - 90 AND site_number IS NOT NULL AND product_key IS NOT NULL
      AND single_units > 0 AND sales_usd > 0
)
SELECT unified_category, product_key, count(*) AS selling_sites, sum(site_units)::BIGINT AS units,
       count(*) / all_sites AS numeric_distribution,
       sum(site_sales)::DOUBLE / all_sales::DOUBLE AS weighted_distribution,
       sum(site_units) / 13 / count(*) AS units_per_site_week
FROM (SELECT unified_category, site_number, product_key, sum(single_units) AS site_units FROM sold GROUP BY ALL)
JOIN (SELECT unified_category, site_number, sum(sales_usd) AS site_sales FROM sold GROUP BY ALL)
    USING (unified_category, site_number)
JOIN (SELECT unified_category, count(DISTINCT site_number) AS all_sites, sum(sales_usd) AS all_sales
      FROM sold GROUP BY ALL)
    USING (unified_category)
GROUP BY unified_category, product_key, all_sites, all_sales
