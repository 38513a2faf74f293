-- uses: site_dim, site_dim_1_week_back
SELECT * EXCLUDE (franchise_flag, old_status, new_status),
       CASE WHEN old_status IS NULL THEN 'insert' WHEN new_status IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       old_status, new_status, franchise_flag
FROM (
    SELECT * EXCLUDE (same_site, is_new),
           min(same_site) FILTER (NOT is_new) AS old_status, min(same_site) FILTER (is_new) AS new_status
    FROM (SELECT *, true AS is_new FROM site_dim UNION ALL SELECT *, false FROM site_dim_1_week_back)
    GROUP BY ALL
)
WHERE old_status IS DISTINCT FROM new_status
