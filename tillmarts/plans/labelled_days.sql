SELECT calendar_date AS business_date, fiscal_week_end_date AS week_end_date, fiscal_year_key AS fiscal_year,
       fiscal_period_number AS fiscal_period, fiscal_week_number AS fiscal_week
FROM calendar_days
JOIN fiscal_weeks USING (fiscal_week_key)
JOIN fiscal_periods USING (fiscal_period_key)
