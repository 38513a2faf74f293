-- uses: labelled_days
SELECT business_date, week_end_date, fiscal_year, fiscal_week,
       concat_ws('-', fiscal_year, fiscal_week) AS fiscal_year_week,
       business_date - 364 AS same_day_ly, week_end_date - 364 AS same_week_end_ly
FROM labelled_days
WHERE business_date BETWEEN $py_start AND $cy_end
