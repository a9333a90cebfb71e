-- uses: monitored_sensors, clean_measurements
WITH pairs AS (
    SELECT station_id, a.sensor_id AS first_sensor_id, b.sensor_id AS second_sensor_id, a.parameter
    FROM monitored_sensors a JOIN monitored_sensors b USING (station_id, parameter_sk)
    WHERE a.list_index < b.list_index
), differences AS (
    SELECT p.*, ((b.value - a.value) * 10000)::BIGINT AS steps
    FROM pairs p
    LEFT JOIN clean_measurements a ON a.sensor_id = first_sensor_id
    LEFT JOIN clean_measurements b
      ON b.sensor_id = second_sensor_id AND b.measurement_timestamp = a.measurement_timestamp
)
SELECT station_id, first_sensor_id, second_sensor_id, parameter, count(steps) AS shared_readings,
       (round(sum(steps) / count(steps)) / 10000)::DECIMAL(12, 4) AS mean_difference,
       (round(sum(abs(steps)) / count(steps)) / 10000)::DECIMAL(12, 4) AS mean_abs_difference
FROM differences
GROUP BY ALL
