-- uses: site_week_spine, same_site_filtered
SELECT site_number, min(week_end_date) AS site_min_date, max(week_end_date) AS site_max_date,
       count(DISTINCT week_end_date) AS weeks_present,
       any_value(open_weeks) - count(DISTINCT week_end_date) AS weeks_missing
FROM same_site_filtered
JOIN (SELECT site_number, count(DISTINCT week_end_date) AS open_weeks FROM site_week_spine GROUP BY ALL)
    USING (site_number)
GROUP BY ALL
