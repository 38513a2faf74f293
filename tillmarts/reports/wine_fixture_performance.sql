-- uses: weekly_sales
WITH sites AS (
    SELECT site_number, sum(sales_cy) AS cy, sum(sales_py) AS py,
           unnest(['wine_fixture', 'pb_rack', 'breezer_cooler', 'standing_cooler']) AS fixture
    FROM weekly_sales
    WHERE unified_category = 'Wine' AND site_number IS NOT NULL
    GROUP BY site_number
), fitted AS (
    SELECT DISTINCT site_number, fixture, true AS has_it
    FROM site_fixtures UNPIVOT (answer FOR fixture IN (wine_fixture, pb_rack, breezer_cooler, standing_cooler))
    WHERE translate(trim(answer, ' '), 'YES', 'yes') IN ('yes', 'y')
)
SELECT fixture, has_it IS NOT NULL AS equipped, count(*) AS site_count,
       sum(cy)::DECIMAL(22, 2) AS sales_cy, sum(py)::DECIMAL(22, 2) AS sales_py,
       median(cy::DOUBLE) AS median_site_sales,
       if(sum(py) > 0, sum(cy - py)::DOUBLE / sum(py)::DOUBLE, NULL) AS growth
FROM sites
LEFT JOIN fitted USING (site_number, fixture)
GROUP BY ALL
