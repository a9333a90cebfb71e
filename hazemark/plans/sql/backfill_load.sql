-- uses: monitored_sensors, clean_measurements
WITH landed AS (
    SELECT station_sk, measurement_timestamp, parameter, value, unit
    FROM monitored_sensors JOIN dim_station USING (station_id) JOIN clean_measurements USING (sensor_id)
    WHERE measurement_timestamp <= TIMESTAMPTZ '2024-01-31 00:00:00Z'
    QUALIFY row_number() OVER (PARTITION BY station_sk, parameter, measurement_timestamp ORDER BY list_index) = 1
)
SELECT l.*, f.value AS old_value, if(f.value IS NULL, 'inserted', 'revised') AS action
FROM landed l LEFT JOIN fact_air_quality_measurement f USING (station_sk, parameter, measurement_timestamp)
WHERE f.value IS DISTINCT FROM l.value OR f.unit <> l.unit
