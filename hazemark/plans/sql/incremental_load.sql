-- uses: due_readings
SELECT * EXCLUDE (parameter_sk) FROM due_readings
UNION ALL
SELECT * FROM fact_air_quality_measurement ANTI JOIN due_readings USING (station_sk, parameter, measurement_timestamp)
