-- uses: stripped_targets, pm25_trailing_mean, pm25_exceedance_summary, no2_top_stations
WITH found AS (
    SELECT 'pm25_trailing_mean' AS report, * FROM pm25_trailing_mean
    UNION ALL BY NAME SELECT 'pm25_exceedance_summary' AS report, * FROM pm25_exceedance_summary
    UNION ALL BY NAME SELECT 'no2_top_stations' AS report, * FROM no2_top_stations
)
SELECT target_id, wanted.report, found.report IS NOT NULL AS has_data, locality_name, country_name, station_name,
       parameter, unit, mean_value, exceedance_dates, day_count
FROM (SELECT *, unnest(['pm25_trailing_mean', 'pm25_exceedance_summary', 'no2_top_stations']) AS report
      FROM stripped_targets) wanted
LEFT JOIN found
  ON found.report = wanted.report AND lower(country_name) = lower(country) AND lower(locality_name) = lower(locality)
