SELECT table_name, column_name, count(*) AS row_count, count(*) FILTER (cell IS NULL) AS null_count,
       count(*) FILTER (cell = '') AS empty_count,
       count(*) FILTER (left(cell, 1) IN (' ', chr(9)) OR right(cell, 1) IN (' ', chr(9))) AS padded_count,
       count(DISTINCT cell) AS distinct_count
FROM (
    SELECT 'pos_lines' AS table_name, *
    -- Adding 0 keeps -0.0 and 0.0 from becoming two different texts.
    FROM (SELECT COLUMNS(*)::VARCHAR
          FROM (SELECT * REPLACE (latitude + 0.0 AS latitude, longitude + 0.0 AS longitude) FROM pos_lines))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'site_info', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM site_info) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'site_fixtures', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM site_fixtures) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'brand_mapping', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM brand_mapping) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'calendar_days', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM calendar_days) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'fiscal_weeks', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fiscal_weeks) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'fiscal_periods', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fiscal_periods) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
)
GROUP BY ALL
