-- uses: rank_stations
SELECT locality_name, country_name, station_name, 'no2' AS parameter, unit, mean_value
FROM rank_stations
WHERE station_rank = 1
