WITH days AS (
    SELECT site_number, business_date, business_unit, region, market, latitude, longitude
    FROM pos_lines
    WHERE site_number IS NOT NULL AND business_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_number, business_date ORDER BY loaded_at DESC, line_id DESC) = 1
), starts AS (
    SELECT *
    FROM days
    WINDOW w AS (PARTITION BY site_number ORDER BY business_date)
    QUALIFY row_number() OVER w = 1
         OR business_unit IS DISTINCT FROM lag(business_unit) OVER w
         OR region IS DISTINCT FROM lag(region) OVER w
         OR market IS DISTINCT FROM lag(market) OVER w
         OR latitude IS DISTINCT FROM lag(latitude) OVER w
         OR longitude IS DISTINCT FROM lag(longitude) OVER w
)
SELECT site_number, (row_number() OVER w)::INT AS version_number, business_date AS valid_from,
       lead(business_date) OVER w - 1 AS valid_to, business_unit, region, market, latitude, longitude
FROM starts
WINDOW w AS (PARTITION BY site_number ORDER BY business_date)
