SELECT site_number, radians(latitude) AS north, radians(longitude) AS east
FROM pos_lines
WHERE site_number IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
QUALIFY row_number() OVER (PARTITION BY site_number ORDER BY loaded_at DESC, line_id DESC) = 1
