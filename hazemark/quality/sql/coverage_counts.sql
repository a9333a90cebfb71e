-- uses: match_target_stations, scan_station_sensors, monitored_sensors, scan_measurements
WITH loaded AS (SELECT * FROM match_target_stations WHERE valid)
SELECT target_id,
       (SELECT count(*) FROM match_target_stations WHERE target_id = t.target_id) AS stations_matched,
       (SELECT count(*) FROM loaded WHERE target_id = t.target_id) AS stations_loaded,
       (SELECT count(*) FROM loaded JOIN scan_station_sensors USING (station_id)
        WHERE target_id = t.target_id) AS sensors_found,
       (SELECT count(*) FROM loaded JOIN monitored_sensors USING (station_id)
        WHERE target_id = t.target_id) AS sensors_relevant,
       (SELECT count(*) FROM loaded JOIN monitored_sensors USING (station_id) JOIN scan_measurements USING (sensor_id)
        WHERE target_id = t.target_id) AS readings_fetched
FROM load_targets t
