SELECT product_key,
       arg_max(trim(upc, ' '), recency) FILTER (trim(upc, ' ') <> '') AS upc,
       arg_max(trim(item_desc, ' '), recency) FILTER (trim(item_desc, ' ') <> '') AS item_desc,
       arg_max(trim(brand, ' '), recency) FILTER (trim(brand, ' ') <> '') AS brand,
       arg_max(trim(manufacturer, ' '), recency) FILTER (trim(manufacturer, ' ') <> '') AS manufacturer,
       arg_max(trim(size_desc, ' '), recency) FILTER (trim(size_desc, ' ') <> '') AS size_desc,
       arg_max(trim(unified_category, ' '), recency) FILTER (trim(unified_category, ' ') <> '') AS unified_category,
       arg_max(trim(unified_sub_category, ' '), recency) FILTER (trim(unified_sub_category, ' ') <> '')
           AS unified_sub_category,
       count(DISTINCT nullif(trim(item_desc, ' '), '')) AS description_count,
       min(business_date) AS first_sold, max(business_date) AS last_sold
FROM (SELECT *, row_number() OVER (ORDER BY business_date NULLS FIRST, loaded_at, line_id) AS recency FROM pos_lines)
WHERE product_key IS NOT NULL
GROUP BY product_key
