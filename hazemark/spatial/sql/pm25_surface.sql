-- uses: placed_stations
WITH levels AS (
    SELECT latitude, longitude, avg(value) AS level
    FROM fact_air_quality_measurement JOIN placed_stations USING (station_sk)
    WHERE parameter = 'pm25' AND measurement_timestamp >= TIMESTAMPTZ '2024-01-24 00:00:00Z'
    GROUP BY station_sk, latitude, longitude
), nearby_rows AS (
    SELECT *, (floor(latitude * 8) + unnest(range(-2, 3)))::INTEGER AS cell_row FROM levels
), distances AS (
    SELECT *, 2 * 6371 * asin(least(1, sqrt(
                  pow(sin(radians((cell_row + 0.5) / 8 - latitude) / 2), 2)
                  + cos(radians(latitude)) * cos(radians((cell_row + 0.5) / 8))
                    * pow(sin(radians((cell_column + 0.5) / 8 - longitude) / 2), 2)))) AS km
    FROM (SELECT *, unnest(range(-1440, 1440))::INTEGER AS cell_column FROM nearby_rows)
    WHERE cell_row BETWEEN -720 AND 719
)
SELECT cell_row, cell_column, count(*) AS station_count,
       sum(level / pow(greatest(km, 1), 2)) / sum(1 / pow(greatest(km, 1), 2)) AS estimate
FROM distances
WHERE km <= 15
GROUP BY ALL
