-- uses: monitored_sensors
SELECT station_sk, sensor_id, list_index, parameter_sk, parameter, unit,
       coalesce(last_updated_at, TIMESTAMPTZ '2024-01-24 00:00:00Z') AS range_start,
       TIMESTAMPTZ '2024-01-31 00:00:00Z' AS range_end,
       last_updated_at IS NULL AS never_loaded
FROM monitored_sensors
JOIN dim_station USING (station_id)
LEFT JOIN ctrl_parameter_high_watermark USING (station_sk, parameter_sk)
