-- uses: product_dim, site_dim, date_dim, site_week_spine, promo_dim
SELECT 'product' AS table_name, count(*) AS row_count, 11 AS column_count, count(DISTINCT product_key) AS distinct_keys
FROM product_dim
UNION ALL SELECT 'site', count(*), 16, count(DISTINCT site_number) FROM site_dim
UNION ALL SELECT 'date', count(*), 4, count(DISTINCT week_end_date) FROM date_dim
UNION ALL SELECT 'site_week', count(*), 4, count(DISTINCT site_week_key) FROM site_week_spine
UNION ALL SELECT 'promotion', count(*), 4, count(DISTINCT promotion_key) FROM promo_dim
