-- uses: scoped_lines, fiscal_calendar
WITH deliveries AS (
    SELECT line_id, loaded_at, count(*) AS copies, loaded_at = max(loaded_at) OVER (PARTITION BY line_id) AS is_latest
    FROM pos_lines
    GROUP BY line_id, loaded_at
), counted AS (
    SELECT unified_category, line_id, loaded_at, in_cy,
           in_py AND business_date + 364 IN (SELECT business_date FROM fiscal_calendar) AS aligned,
           coalesce(sales_usd, 0) AS amount, count(*) AS times,
           count(*) - if(is_latest, count(*) // copies, 0) AS too_often
    FROM scoped_lines
    JOIN deliveries USING (line_id, loaded_at)
    GROUP BY unified_category, line_id, loaded_at, in_cy, in_py, business_date, sales_usd, is_latest, copies
)
SELECT unified_category,
       sum(if(in_cy, amount * times, 0))::DECIMAL(22, 2) AS sales_cy,
       sum(if(aligned, amount * times, 0))::DECIMAL(22, 2) AS sales_py,
       sum(if(in_cy, amount * too_often, 0))::DECIMAL(22, 2) AS excess_cy,
       sum(if(aligned, amount * too_often, 0))::DECIMAL(22, 2) AS excess_py
FROM counted
WHERE in_cy OR aligned
GROUP BY ALL
