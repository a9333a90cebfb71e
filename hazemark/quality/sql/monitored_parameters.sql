-- uses: monitored_sensors
SELECT p.*, count(sensor_id) AS sensors, count(DISTINCT station_id) AS stations,
       count(*) FILTER (unit_differs) AS sensors_in_other_unit
FROM config_parameter_to_monitor p LEFT JOIN monitored_sensors USING (parameter_sk)
GROUP BY ALL
