-- uses: exceedance_days
SELECT locality_name, country_name, parameter, unit,
       string_agg(exceedance_date::VARCHAR, ', ' ORDER BY exceedance_date) AS exceedance_dates, count(*) AS day_count
FROM exceedance_days
GROUP BY ALL
