-- uses: stations_after_load, load_localities
SELECT station_id, station_sk, station_name, provider_name, latitude, longitude, locality_name, country_code, s.action
FROM stations_after_load s LEFT JOIN load_localities USING (locality_sk)
