SELECT provider_name, count(DISTINCT station_sk) AS stations, count(DISTINCT locality_sk) AS localities,
       count(DISTINCT station_sk) FILTER (latitude IS NULL OR longitude IS NULL) AS unplaced_stations,
       count(DISTINCT station_sk) FILTER (measurement_timestamp >= TIMESTAMPTZ '2024-01-24 00:00:00Z')
           AS active_stations,
       count(value) AS reading_count, count(*) FILTER (value < 0) AS negative_readings,
       max(measurement_timestamp) AS latest_reading
FROM dim_station LEFT JOIN fact_air_quality_measurement USING (station_sk)
GROUP BY provider_name
