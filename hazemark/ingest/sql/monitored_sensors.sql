-- uses: scan_station_sensors
SELECT station_id, sensor_id, list_index, parameter_sk, parameter_name AS parameter, unit,
       nullif(s.sensor_unit, '') AS sensor_unit, coalesce(nullif(s.sensor_unit, '') <> unit, false) AS unit_differs
FROM scan_station_sensors s JOIN config_parameter_to_monitor USING (parameter_id)
WHERE sensor_id <> 0
QUALIFY row_number() OVER (PARTITION BY station_id, sensor_id ORDER BY list_index DESC) = 1
