WITH labels AS (
    SELECT 'unified_category' AS column_name, unified_category AS label, line_id, sales_usd,
           unnest(['Cigarettes', 'Instant Lottery Sales', 'Online Lotto Sales', 'Liquor', 'Wine',
                   'Other Tobacco Products', 'Beer', 'E-Cigs Pods', 'E-Cigs Devices']) AS expected
    FROM pos_lines
    UNION ALL
    SELECT 'business_unit', business_unit, line_id, sales_usd, 'Unknown' FROM pos_lines
    UNION ALL
    SELECT 'item_desc', item_desc, line_id, sales_usd, 'TB LIQUOR' FROM pos_lines
    UNION ALL
    SELECT 'division_desc', division_desc, line_id, sales_usd,
           unnest(['9500 - Full Franchise POS', '9600 - North Full Franchise POS'])
    FROM (SELECT DISTINCT site_number, division_desc FROM site_info)
    LEFT JOIN pos_lines USING (site_number)
), summed AS (
    SELECT column_name, label, expected, count(line_id) AS line_count,
           coalesce(sum(sales_usd), 0)::DECIMAL(22, 2) AS amount
    FROM labels
    GROUP BY ALL
), bared AS (
    SELECT *, upper(regexp_replace(label, '[^\p{L}\p{N}]', '', 'g')) AS bare_label,
           upper(regexp_replace(expected, '[^\p{L}\p{N}]', '', 'g')) AS bare_expected
    FROM summed
)
SELECT column_name, label, expected, line_count, amount
FROM bared
WHERE if(column_name = 'item_desc',
         contains(bare_label, bare_expected) AND NOT contains(label, expected),
         bare_label = bare_expected AND label <> expected)
