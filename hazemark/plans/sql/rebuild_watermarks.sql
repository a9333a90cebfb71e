-- uses: monitored_series, fetch_ranges, latest_failed_sensors
SELECT station_sk, parameter_sk, w.last_updated_at AS previous_watermark,
       CASE WHEN is_monitored IS NULL THEN w.last_updated_at
            WHEN is_held AND latest > coalesce(w.last_updated_at, '-infinity') THEN w.last_updated_at
            ELSE latest END AS last_updated_at
FROM (SELECT *, true AS is_monitored FROM monitored_series)
FULL JOIN ctrl_parameter_high_watermark w USING (station_sk, parameter_sk)
LEFT JOIN (SELECT station_sk, parameter_sk, max(measurement_timestamp) AS latest
           FROM fact_air_quality_measurement JOIN config_parameter_to_monitor ON parameter = parameter_name
           WHERE measurement_timestamp <= TIMESTAMPTZ '2024-01-31 00:00:00Z'
           GROUP BY ALL) USING (station_sk, parameter_sk)
LEFT JOIN (SELECT DISTINCT station_sk, parameter_sk, true AS is_held
           FROM fetch_ranges JOIN latest_failed_sensors USING (sensor_id)) USING (station_sk, parameter_sk)
