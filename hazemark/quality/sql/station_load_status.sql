-- uses: scan_station_sensors, monitored_sensors, latest_failed_sensors
WITH counted AS (
    SELECT station_sk, station_id,
           (SELECT count(*) FROM scan_station_sensors l WHERE l.station_id = s.station_id) AS sensors_found,
           (SELECT count(*) FROM monitored_sensors m WHERE m.station_id = s.station_id) AS sensors_relevant,
           (SELECT count(*) FROM monitored_sensors m JOIN latest_failed_sensors USING (sensor_id)
            WHERE m.station_id = s.station_id) AS sensors_failed
    FROM dim_station s
)
SELECT *,
       CASE WHEN sensors_found = 0 THEN 'no_sensors'
            WHEN NOT EXISTS (SELECT 1 FROM config_parameter_to_monitor) THEN 'no_parameters'
            WHEN sensors_relevant = 0 THEN 'no_relevant_sensors'
            WHEN sensors_failed > 0 THEN 'fetch_failed' ELSE 'ok' END AS status,
       sensors_relevant > 0 AND sensors_failed = 0 AS succeeded
FROM counted
