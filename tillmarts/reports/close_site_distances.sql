-- uses: site_positions
-- Sites more than 0.002 radians apart in latitude are more than 12 km apart.
SELECT a.site_number, b.site_number AS other_site,
       round(2 * 6371000 * asin(least(1, sqrt(
           sin((b.north - a.north) / 2) ** 2
           + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ** 2)))) AS metres
FROM site_positions a
JOIN site_positions b ON b.north BETWEEN a.north - 0.002 AND a.north + 0.002 AND b.site_number <> a.site_number
