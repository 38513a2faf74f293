-- uses: enriched_sales
SELECT * REPLACE (if(abs(package_qty) < 9999999.995, round(package_qty, 2), NULL)::DECIMAL(9, 2) AS package_qty)
FROM (
    SELECT DISTINCT product_key, unified_department, unified_category, unified_sub_category, sub_category_desc,
                    manufacturer, brand_group, brand, size_desc, package_qty, item_upc_desc
    FROM enriched_sales
)
