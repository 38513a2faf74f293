SELECT *
FROM pos_lines
WHERE unified_category IN ('Cigarettes', 'Instant Lottery Sales', 'Online Lotto Sales', 'Liquor', 'Wine',
                           'Other Tobacco Products', 'Beer', 'E-Cigs Pods', 'E-Cigs Devices')
