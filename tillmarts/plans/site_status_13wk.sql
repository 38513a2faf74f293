-- uses: site_units
SELECT * FROM site_units WHERE unified_category <> 'Wine'
