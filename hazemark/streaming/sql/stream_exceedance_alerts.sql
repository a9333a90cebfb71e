SELECT DISTINCT locality_sk, timezone('UTC', measurement_timestamp)::DATE AS exceedance_date,
       locality_name, country_name
FROM measurement_feed JOIN dim_station USING (station_sk) JOIN dim_locality USING (locality_sk)
WHERE parameter = 'pm25' AND value > 25 AND measurement_timestamp IS NOT NULL
