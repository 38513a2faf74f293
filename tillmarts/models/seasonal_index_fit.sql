WITH RECURSIVE cells AS (
    SELECT unified_category, site_number, week_end_date, sum(sales_usd)::DOUBLE AS sales
    FROM pos_lines
    WHERE unified_category IS NOT NULL AND site_number IS NOT NULL AND week_end_date IS NOT NULL
    GROUP BY ALL
    HAVING sum(sales_usd) > 0
), fit(step, unified_category, week_end_date, site_count, week_index) AS (
    SELECT 0, unified_category, week_end_date, count(*), 1::DOUBLE FROM cells GROUP BY ALL
    UNION ALL
    SELECT step + 1, unified_category, week_end_date, count(*), sum(sales) / sum(site_level)
    FROM (
        SELECT *, sum(sales) OVER site / sum(week_index) OVER site AS site_level
        FROM cells
        JOIN fit USING (unified_category, week_end_date)
        WHERE step < 10
        WINDOW site AS (PARTITION BY unified_category, site_number)
    )
    GROUP BY step, unified_category, week_end_date
)
SELECT unified_category, week_end_date, site_count,
       week_index / avg(week_index) OVER (PARTITION BY unified_category) AS seasonal_index
FROM fit
WHERE step = 10
