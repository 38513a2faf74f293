-- uses: enriched_sales, franchise_sites
SELECT *,
       CASE WHEN coalesce(units_cy, 0) = 0 OR units_py IS NULL THEN 'PY Only'
            WHEN units_py = 0 THEN 'CY Only'
            ELSE 'Same Site' END AS same_site,
       if(site_number IN (SELECT site_number FROM franchise_sites), 'Y', 'N') AS franchise_flag
FROM (
    SELECT site_number, business_unit, region, market, latitude, longitude, state, country,
           wine_fixture, pb_rack, fixture_group, breezer_cooler, standing_cooler, unified_category,
           sum(units_cy)::BIGINT AS units_cy, sum(units_py)::DECIMAL(22, 3) AS units_py
    FROM enriched_sales
    WHERE unified_category = 'Wine' OR week_end_date BETWEEN $recent_start AND $run_date
    GROUP BY ALL
)
