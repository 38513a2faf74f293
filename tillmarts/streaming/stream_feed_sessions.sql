WITH loads AS (
    SELECT site_number, loaded_at, count(*) AS line_count,
           epoch_us(loaded_at) - epoch_us(lag(loaded_at) OVER (PARTITION BY site_number ORDER BY loaded_at)) AS pause
    FROM pos_lines
    WHERE site_number IS NOT NULL
    GROUP BY site_number, loaded_at
), numbered AS (
    SELECT *,
           sum(if(pause > 72 * 3600 * 1000000::BIGINT, 1, 0)) OVER (PARTITION BY site_number ORDER BY loaded_at)
               AS spell
    FROM loads
), sessions AS (
    SELECT site_number, min(loaded_at) AS first_load, max(loaded_at) AS last_load, sum(line_count)::BIGINT AS line_count
    FROM numbered
    GROUP BY site_number, spell
)
SELECT *, (epoch_us(lead(first_load) OVER (PARTITION BY site_number ORDER BY first_load)) - epoch_us(last_load))
              // 1000000 AS silence_seconds
FROM sessions
