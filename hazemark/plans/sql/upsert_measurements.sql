-- uses: upsert_affected_rows
SELECT station_sk, measurement_timestamp, parameter, value, unit FROM upsert_affected_rows
UNION ALL
SELECT * FROM fact_air_quality_measurement
ANTI JOIN upsert_affected_rows USING (station_sk, parameter, measurement_timestamp)
