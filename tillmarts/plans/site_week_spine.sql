-- uses: site_week_grid, same_site_filtered
SELECT g.*
FROM site_week_grid g
JOIN (
    SELECT site_number, min(week_end_date) AS first_week, max(week_end_date) AS last_week
    FROM same_site_filtered
    GROUP BY ALL
) USING (site_number)
WHERE week_end_date BETWEEN first_week AND last_week
