WITH dated AS (
    SELECT promotion_key, product_key, business_date, coalesce(single_units, 0) AS units
    FROM pos_lines
    WHERE business_date IS NOT NULL AND product_key IS NOT NULL
), runs AS (
    SELECT promotion_key, min(business_date) AS start_date, max(business_date) AS end_date,
           count(DISTINCT product_key) AS product_count
    FROM dated
    GROUP BY ALL
), summed AS (
    SELECT runs.*,
           sum(if(business_date BETWEEN start_date AND end_date, units, 0))::BIGINT AS run_units,
           sum(if(business_date BETWEEN start_date - 28 AND start_date - 1, units, 0))::BIGINT AS before_units,
           sum(if(business_date BETWEEN end_date + 1 AND end_date + 28, units, 0))::BIGINT AS after_units
    FROM runs
    JOIN (SELECT DISTINCT promotion_key, product_key FROM dated) USING (promotion_key)
    JOIN (SELECT product_key, business_date, units FROM dated) USING (product_key)
    GROUP BY ALL
)
SELECT *, if(before_units > 0, run_units / (end_date - start_date + 1) / (before_units / 28), NULL) AS lift
FROM summed
