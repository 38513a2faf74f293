SELECT run_date, sunday - 364 AS cy_start, sunday AS cy_end, sunday - 728 AS py_start, sunday - 364 AS py_end,
       run_date - 91 AS recent_start
FROM (SELECT calendar_date AS run_date, calendar_date - dayofweek(calendar_date)::INT AS sunday FROM calendar_days)
