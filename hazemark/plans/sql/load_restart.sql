-- uses: due_readings, incremental_load, fetch_ranges, latest_failed_sensors
WITH loaded AS (
    SELECT station_sk, parameter_sk, max(measurement_timestamp) AS latest
    FROM due_readings
    ANTI JOIN (SELECT * FROM fetch_ranges JOIN latest_failed_sensors USING (sensor_id)) USING (station_sk, parameter_sk)
    GROUP BY ALL
), totals AS (
    SELECT station_sk, parameter_sk, count(*) AS facts, sum(value)::DECIMAL(28, 4) AS value_sum
    FROM incremental_load JOIN config_parameter_to_monitor ON parameter = parameter_name
    GROUP BY ALL
)
SELECT station_sk, parameter_sk, w.last_updated_at AS previous_watermark,
       greatest(w.last_updated_at, latest) AS last_updated_at, coalesce(facts, 0) AS fact_count, value_sum
FROM ctrl_parameter_high_watermark w
LEFT JOIN loaded USING (station_sk, parameter_sk)
LEFT JOIN totals USING (station_sk, parameter_sk)
