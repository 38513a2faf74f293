-- uses: unmapped_brands
WITH pairs AS (
    SELECT u.country, u.unified_category, u.brand_desc,
           b.brand_desc AS suggested_brand, b.brand_group AS suggested_group,
           lower(trim(u.brand_desc, ' ' || chr(9))) AS sent, lower(trim(b.brand_desc, ' ' || chr(9))) AS known
    FROM unmapped_brands u
    JOIN brand_mapping b ON b.country = u.country AND b.category = u.unified_category
    WHERE b.brand_group IS NOT NULL AND sent <> '' AND known <> ''
), alphabets AS (
    -- DuckDB counts edits in bytes, so each pair's letters are first replaced by one-byte stand-ins.
    SELECT *, array_to_string(list_distinct(string_split(sent || known, '')), '') AS letters,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS stand_ins
    FROM pairs
)
SELECT country, unified_category, brand_desc, suggested_brand, suggested_group,
       levenshtein(translate(sent, letters, stand_ins), translate(known, letters, stand_ins))::INT AS edit_distance
FROM alphabets
WHERE edit_distance <= 2
QUALIFY row_number() OVER (
    PARTITION BY country, unified_category, brand_desc ORDER BY edit_distance, suggested_brand, suggested_group) = 1
