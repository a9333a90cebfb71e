-- uses: valid_deliveries
SELECT station_sk, measurement_timestamp, parameter, value, unit
FROM valid_deliveries ANTI JOIN fact_air_quality_measurement USING (station_sk, parameter, measurement_timestamp)
QUALIFY row_number() OVER (PARTITION BY station_sk, parameter, measurement_timestamp ORDER BY delivery_id) = 1
