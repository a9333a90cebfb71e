-- uses: valid_deliveries
SELECT w.station_sk, w.parameter_sk, count(DISTINCT measurement_timestamp) AS batch_rows,
       max(measurement_timestamp) AS batch_latest, w.last_updated_at AS previous_watermark,
       greatest(w.last_updated_at, max(measurement_timestamp)) AS last_updated_at
FROM ctrl_parameter_high_watermark w
LEFT JOIN config_parameter_to_monitor p USING (parameter_sk)
LEFT JOIN valid_deliveries d ON d.station_sk = w.station_sk AND d.parameter = p.parameter_name
GROUP BY w.station_sk, w.parameter_sk, w.last_updated_at
