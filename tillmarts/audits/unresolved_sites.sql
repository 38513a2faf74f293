-- uses: franchise_sites
SELECT site_number, region,
       CASE WHEN NOT EXISTS (FROM site_info i WHERE i.site_number = s.site_number) THEN 'not_listed'
            WHEN NOT EXISTS (FROM franchise_sites f WHERE f.site_number = s.site_number) THEN 'not_franchise'
            WHEN NOT EXISTS (FROM franchise_sites f WHERE f.site_number = s.site_number AND f.region_id = s.region)
                THEN 'other_region'
            ELSE 'no_unit_name' END AS reason,
       line_count, amount, first_date, last_date
FROM (
    SELECT site_number, region, count(*) AS line_count, sum(coalesce(sales_usd, 0))::DECIMAL(22, 2) AS amount,
           min(business_date) AS first_date, max(business_date) AS last_date
    FROM pos_lines
    WHERE business_unit = 'Unknown'
    GROUP BY ALL
) s
WHERE NOT EXISTS (
    FROM franchise_sites f
    WHERE f.site_number = s.site_number AND f.region_id = s.region AND f.bu_simplified_name <> 'Unknown'
)
