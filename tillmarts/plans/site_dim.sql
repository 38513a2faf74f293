-- uses: site_units
SELECT * EXCLUDE (units_cy, units_py) FROM site_units
