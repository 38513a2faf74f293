-- uses: same_site_filtered
SELECT concat_ws('|', site_number, week_end_date) AS site_week_key, site_number, week_end_date,
       unnest((SELECT list(DISTINCT unified_category) FROM same_site_filtered)) AS unified_category
FROM (
    SELECT site_number, unnest((SELECT list(DISTINCT week_end_date) FROM same_site_filtered)) AS week_end_date
    FROM (SELECT DISTINCT site_number FROM same_site_filtered)
)
