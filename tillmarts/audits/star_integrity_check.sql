-- uses: enriched_sales, product_dim, site_dim, date_dim, site_week_spine, promo_dim
WITH lookups AS (
    SELECT 'product' AS table_name, product_key IS NULL AS no_key,
           (SELECT count(*) FROM product_dim t WHERE t.product_key = s.product_key) AS matches
    FROM enriched_sales s
    UNION ALL
    SELECT 'site', site_number IS NULL OR unified_category IS NULL,
           (SELECT count(*) FROM site_dim t
            WHERE t.site_number = s.site_number AND t.unified_category = s.unified_category)
    FROM enriched_sales s
    UNION ALL
    SELECT 'date', week_end_date IS NULL, (SELECT count(*) FROM date_dim t WHERE t.week_end_date = s.week_end_date)
    FROM enriched_sales s
    UNION ALL
    SELECT 'site_week', site_week_key IS NULL OR unified_category IS NULL,
           (SELECT count(*) FROM site_week_spine t
            WHERE t.site_week_key = s.site_week_key AND t.unified_category = s.unified_category)
    FROM enriched_sales s
    UNION ALL
    SELECT 'promotion', promotion_key IS NULL,
           (SELECT count(*) FROM promo_dim t WHERE t.promotion_key = s.promotion_key)
    FROM enriched_sales s
)
SELECT table_name, count(*) FILTER (no_key) AS null_key_rows,
       count(*) FILTER (NOT no_key AND matches = 0) AS orphan_rows,
       count(*) FILTER (matches = 1) AS single_rows, count(*) FILTER (matches > 1) AS ambiguous_rows,
       coalesce(sum(matches), 0)::BIGINT AS matched_pairs
FROM (SELECT unnest(['product', 'site', 'date', 'site_week', 'promotion']) AS table_name)
LEFT JOIN lookups USING (table_name)
GROUP BY ALL
