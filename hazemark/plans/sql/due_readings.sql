-- What an incremental load of all stored stations upserts.
-- uses: fetch_ranges, clean_measurements
SELECT station_sk, measurement_timestamp, parameter, value, unit, parameter_sk
FROM fetch_ranges JOIN clean_measurements USING (sensor_id)
WHERE measurement_timestamp BETWEEN range_start AND range_end
QUALIFY row_number() OVER (PARTITION BY station_sk, parameter, measurement_timestamp ORDER BY list_index) = 1
