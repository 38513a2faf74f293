WITH sold AS (
    FROM pos_lines
    WHERE site_number IS NOT NULL AND product_key IS NOT NULL AND business_date IS NOT NULL AND single_units > 0
), covers AS (
    SELECT DISTINCT promotion_key, product_key, start_date, end_date
    FROM promotion_plan JOIN promotion_items USING (promotion_key)
), verdicts AS (
    SELECT c.promotion_key, site_number, sales_usd, if(s.promotion_key = c.promotion_key, 'applied', 'missed') AS kind
    FROM sold s JOIN covers c ON s.product_key = c.product_key AND business_date BETWEEN start_date AND end_date
    UNION ALL
    SELECT s.promotion_key, site_number, sales_usd, 'stray'
    FROM sold s ANTI JOIN covers c ON s.promotion_key = c.promotion_key
        AND s.product_key = c.product_key AND business_date BETWEEN start_date AND end_date
    WHERE s.promotion_key IS NOT NULL
)
SELECT v.promotion_key, site_number, count(p.promotion_key) > 0 AS planned,
       count(*) FILTER (kind = 'applied') AS applied_lines, count(*) FILTER (kind = 'missed') AS missed_lines,
       count(*) FILTER (kind = 'stray') AS stray_lines,
       coalesce(sum(sales_usd) FILTER (kind = 'missed'), 0)::DECIMAL(22, 2) AS missed_sales,
       coalesce(sum(sales_usd) FILTER (kind = 'stray'), 0)::DECIMAL(22, 2) AS stray_sales,
       missed_sales::DOUBLE * discount_percent / 100 AS missed_discount,
       applied_lines / nullif(applied_lines + missed_lines, 0) AS compliance
FROM verdicts v LEFT JOIN promotion_plan p ON v.promotion_key = p.promotion_key
GROUP BY v.promotion_key, site_number, discount_percent
