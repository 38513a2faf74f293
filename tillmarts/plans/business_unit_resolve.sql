-- uses: franchise_sites
SELECT l.site_number, l.region, l.business_unit AS sent_unit,
       if(l.business_unit = 'Unknown' AND f.site_number IS NOT NULL, f.bu_simplified_name, l.business_unit)
           AS business_unit,
       count(*) AS line_count
FROM pos_lines l
LEFT JOIN franchise_sites f ON f.site_number = l.site_number AND f.region_id = l.region
GROUP BY ALL
