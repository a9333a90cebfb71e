-- uses: placed_facts
SELECT locality_name, country_name, parameter, unit, measurement_date AS exceedance_date,
       count(*) AS readings_above, count(DISTINCT station_sk) AS stations_above, max(value) AS max_value
FROM placed_facts
WHERE parameter = 'pm25' AND value > 25
GROUP BY ALL
