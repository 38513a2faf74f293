-- uses: weekly_sales
SELECT *, (rank() OVER (PARTITION BY country, unified_category ORDER BY sales_cy DESC))::INT AS sales_rank
FROM (
    SELECT country, unified_category, brand_desc,
           sum(sales_cy)::DECIMAL(22, 2) AS sales_cy, sum(sales_py)::DECIMAL(22, 2) AS sales_py,
           count(DISTINCT site_number) AS site_count
    FROM weekly_sales s
    WHERE NOT EXISTS (
        FROM brand_mapping b
        WHERE b.country = s.country AND b.category = s.unified_category AND b.brand_desc = s.brand_desc
          AND b.brand_group IS NOT NULL
    )
    GROUP BY ALL
)
