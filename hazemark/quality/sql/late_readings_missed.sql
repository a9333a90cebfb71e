-- uses: fetch_ranges, clean_measurements
WITH skipped AS (
    SELECT station_sk, parameter, measurement_timestamp, arg_min(value, list_index) AS landed_value
    FROM fetch_ranges JOIN clean_measurements USING (sensor_id)
    WHERE measurement_timestamp < range_start
    GROUP BY ALL
)
SELECT station_sk, parameter, count(*) AS skipped_readings, count(*) - count(value) AS missing_readings,
       count(*) FILTER (value <> landed_value) AS revised_readings,
       min(measurement_timestamp) FILTER (value IS DISTINCT FROM landed_value) AS oldest_missed
FROM skipped LEFT JOIN fact_air_quality_measurement USING (station_sk, parameter, measurement_timestamp)
GROUP BY ALL
