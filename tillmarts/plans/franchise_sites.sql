SELECT DISTINCT site_number, region_id, division_desc, bu_simplified_name
FROM site_info
WHERE division_desc IN ('9500 - Full Franchise POS', '9600 - North Full Franchise POS')
