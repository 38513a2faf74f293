-- uses: site_dim, site_dim_1_week_back, site_dim_2_weeks_back, site_dim_3_weeks_back, site_dim_4_weeks_back
-- uses: site_dim_5_weeks_back, site_dim_6_weeks_back, site_dim_7_weeks_back, site_dim_8_weeks_back
-- uses: site_dim_9_weeks_back, site_dim_10_weeks_back, site_dim_11_weeks_back, site_dim_12_weeks_back
SELECT run_date, unified_category, same_site, franchise_flag,
       count(*) AS row_count, count(DISTINCT site_number) AS site_count
FROM (
    SELECT $run_date AS run_date, * FROM site_dim
    UNION ALL SELECT $run_date - 7, * FROM site_dim_1_week_back
    UNION ALL SELECT $run_date - 14, * FROM site_dim_2_weeks_back
    UNION ALL SELECT $run_date - 21, * FROM site_dim_3_weeks_back
    UNION ALL SELECT $run_date - 28, * FROM site_dim_4_weeks_back
    UNION ALL SELECT $run_date - 35, * FROM site_dim_5_weeks_back
    UNION ALL SELECT $run_date - 42, * FROM site_dim_6_weeks_back
    UNION ALL SELECT $run_date - 49, * FROM site_dim_7_weeks_back
    UNION ALL SELECT $run_date - 56, * FROM site_dim_8_weeks_back
    UNION ALL SELECT $run_date - 63, * FROM site_dim_9_weeks_back
    UNION ALL SELECT $run_date - 70, * FROM site_dim_10_weeks_back
    UNION ALL SELECT $run_date - 77, * FROM site_dim_11_weeks_back
    UNION ALL SELECT $run_date - 84, * FROM site_dim_12_weeks_back
)
GROUP BY ALL
