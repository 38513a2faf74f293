-- uses: groups_with_status
SELECT *, transitions / sum(transitions) OVER (PARTITION BY unified_category, from_status) AS share
FROM (
    SELECT a.unified_category, a.same_site AS from_status, coalesce(b.same_site, 'absent') AS to_status,
           count(*) AS transitions
    FROM groups_with_status a
    LEFT JOIN groups_with_status b
           ON b.site_number = a.site_number AND b.week_end_date = a.week_end_date + 7
          AND b.unified_category = a.unified_category AND b.unified_sub_category = a.unified_sub_category
    WHERE a.site_number IS NOT NULL AND a.unified_sub_category IS NOT NULL AND a.week_end_date <= $cy_end - 7
    GROUP BY ALL
)
