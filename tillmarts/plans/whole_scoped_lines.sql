-- uses: age_restricted_lines, franchise_sites
SELECT *, business_date >= $cy_start AS in_cy, business_date <= $py_end AS in_py
FROM (
    SELECT l.* REPLACE (
        if(l.business_unit = 'Unknown' AND f.site_number IS NOT NULL, f.bu_simplified_name, l.business_unit)
            AS business_unit)
    FROM age_restricted_lines l
    LEFT JOIN franchise_sites f ON f.site_number = l.site_number AND f.region_id = l.region
)
WHERE business_unit <> 'Unknown' AND business_date BETWEEN $py_start AND $cy_end
