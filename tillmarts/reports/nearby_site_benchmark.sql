-- uses: site_positions, close_site_distances
WITH sites AS (
    SELECT site_number,
           coalesce(sum(sales_usd) FILTER (business_date BETWEEN $cy_start AND $cy_end), 0)::DECIMAL(22, 2)
               AS site_sales
    FROM pos_lines
    SEMI JOIN site_positions USING (site_number)
    GROUP BY ALL
), peers AS (
    SELECT site_number, other_site, row_number() OVER (PARTITION BY site_number ORDER BY metres, other_site) AS place
    FROM close_site_distances
    WHERE metres <= 10000
    QUALIFY place <= 5
)
SELECT s.*, count(other_site)::INT AS peer_count, arg_min(other_site, place) AS nearest_site,
       avg(other.site_sales) AS peer_avg_sales,
       if(peer_avg_sales > 0, s.site_sales::DOUBLE / peer_avg_sales, NULL) AS sales_index
FROM sites s
LEFT JOIN peers USING (site_number)
LEFT JOIN sites other ON other.site_number = other_site
GROUP BY s.site_number, s.site_sales
