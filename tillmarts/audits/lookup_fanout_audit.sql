-- uses: franchise_sites
WITH franchise AS (
    SELECT site_number, region_id, count(*) AS lookup_rows, count(DISTINCT f) AS distinct_rows
    FROM franchise_sites f
    WHERE site_number IS NOT NULL AND region_id IS NOT NULL
    GROUP BY ALL
), fixture AS (
    SELECT site_number, count(*) AS lookup_rows, count(DISTINCT f) AS distinct_rows
    FROM site_fixtures f
    WHERE site_number IS NOT NULL
    GROUP BY ALL
), brands AS (
    SELECT brand_desc, country, category, count(*) AS lookup_rows, count(DISTINCT b) AS distinct_rows
    FROM brand_mapping b
    WHERE brand_desc IS NOT NULL AND country IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
), matches AS (
    SELECT 'franchise' AS lookup_name, k.*, line_id, sales_usd
    FROM franchise k LEFT JOIN pos_lines l ON l.site_number = k.site_number AND l.region = k.region_id
    UNION ALL BY NAME
    SELECT 'fixture' AS lookup_name, k.*, line_id, sales_usd
    FROM fixture k LEFT JOIN pos_lines l ON l.site_number = k.site_number
    UNION ALL BY NAME
    SELECT 'brand' AS lookup_name, k.*, line_id, sales_usd
    FROM brands k
    LEFT JOIN pos_lines l
           ON l.country = k.country AND l.unified_category = k.category
          AND if(l.unified_category = 'Beer', l.manufacturer, trim(l.brand, ' ')) = k.brand_desc
)
SELECT lookup_name, site_number, region_id, brand_desc, country, category, lookup_rows, distinct_rows,
       count(line_id) AS line_count, sum(coalesce(sales_usd, 0) * (lookup_rows - 1))::DECIMAL(22, 2) AS excess_sales
FROM matches
WHERE lookup_rows > 1
GROUP BY ALL
