-- uses: groups_with_status, same_site_status
SELECT g.unified_category, unified_sub_category, count(DISTINCT (site_number, week_end_date)) AS group_count,
       sum(if(g.same_site <> 'exclude', sales_cy, 0))::DECIMAL(22, 2) AS doubled_sales_cy,
       sum(if(g.same_site <> 'exclude', sales_py, 0))::DECIMAL(22, 2) AS doubled_sales_py,
       sum(if(g.same_site = 'exclude', sales_cy, 0))::DECIMAL(22, 2) AS let_in_sales_cy,
       sum(if(g.same_site = 'exclude', sales_py, 0))::DECIMAL(22, 2) AS let_in_sales_py
FROM groups_with_status g
JOIN same_site_status s USING (site_number, week_end_date, unified_sub_category)
WHERE s.unified_category <> g.unified_category
GROUP BY ALL
