-- uses: enriched_sales
SELECT DISTINCT week_end_date, fiscal_year, fiscal_week, fiscal_year_week FROM enriched_sales
