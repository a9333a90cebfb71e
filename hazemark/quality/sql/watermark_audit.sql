-- uses: monitored_series
SELECT station_sk, parameter_sk, last_updated_at, latest_fact,
       CASE WHEN w.station_sk IS NULL THEN 'row_missing'
            WHEN last_updated_at IS NULL AND latest_fact IS NULL THEN 'never_loaded'
            WHEN last_updated_at IS NULL THEN 'unset'
            WHEN latest_fact IS NULL OR last_updated_at > latest_fact THEN 'ahead'
            WHEN last_updated_at < latest_fact THEN 'behind' ELSE 'ok' END AS status
FROM monitored_series
LEFT JOIN ctrl_parameter_high_watermark w USING (station_sk, parameter_sk)
LEFT JOIN (SELECT station_sk, parameter_sk, max(measurement_timestamp) AS latest_fact
           FROM fact_air_quality_measurement JOIN config_parameter_to_monitor ON parameter = parameter_name
           GROUP BY ALL) USING (station_sk, parameter_sk)
