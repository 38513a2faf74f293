-- uses: site_positions, close_site_distances
WITH RECURSIVE neighbours AS (
    SELECT site_number, other_site FROM close_site_distances WHERE metres <= 3000
), reached(site_number, other_site) AS (
    SELECT site_number, site_number FROM site_positions
    UNION
    SELECT r.site_number, n.other_site FROM reached r JOIN neighbours n ON n.site_number = r.other_site
)
SELECT site_number, min(other_site) AS area_id, count(*) AS area_sites,
       (SELECT count(*) FROM neighbours n WHERE n.site_number = r.site_number) AS neighbour_count
FROM reached r
GROUP BY site_number
