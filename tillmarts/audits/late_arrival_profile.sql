WITH first_loads AS (
    SELECT environment_name, business_date, business_date + (7 - isodow(business_date))::INT AS sale_week,
           make_timestamp(epoch_us(loaded_at))::DATE AS load_date,
           max(loaded_at) OVER (PARTITION BY line_id) > loaded_at AS resent
    FROM pos_lines
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at) = 1
), weeks AS (
    SELECT environment_name, sale_week, count(*) AS line_count,
           count(*) FILTER (load_date - business_date > 1) AS late_lines,
           count(*) FILTER (load_date - sale_week >= 3) AS missed_refresh,
           count(*) FILTER (resent) AS resent_lines,
           list_sort(list((load_date - business_date)::INT)) AS lags
    FROM first_loads
    WHERE business_date IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (lags), lags[(line_count + 1) // 2] AS median_lag, lags[(99 * line_count + 99) // 100] AS p99_lag,
       lags[line_count] AS max_lag
FROM weeks
