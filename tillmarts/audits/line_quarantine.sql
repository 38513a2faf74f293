SELECT line_id, loaded_at, site_number, sales_usd,
       concat_ws(',',
           if(site_number IS NULL, 'no_site', NULL),
           if(site_number IS NOT NULL AND NOT EXISTS (FROM site_info s WHERE s.site_number = l.site_number),
              'unlisted_site', NULL),
           if(business_date IS NULL OR week_end_date IS NULL, 'no_date', NULL),
           if(business_date IS NOT NULL AND NOT EXISTS (FROM calendar_days WHERE calendar_date = business_date),
              'not_in_calendar', NULL),
           if(business_date > make_timestamp(epoch_us(loaded_at))::DATE, 'future_date', NULL),
           if(unified_category IS NULL OR unified_sub_category IS NULL, 'no_category', NULL),
           if(single_units IS NULL OR package_qty IS NULL OR sales_usd IS NULL, 'no_measure', NULL)) AS reasons
FROM pos_lines l
WHERE reasons <> ''
