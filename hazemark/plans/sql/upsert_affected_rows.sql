-- uses: valid_deliveries
SELECT station_sk, measurement_timestamp, parameter, d.value, d.unit, f.value AS old_value, f.unit AS old_unit,
       if(f.value IS NULL, 'inserted', 'updated') AS action,
       f.value IS DISTINCT FROM d.value OR f.unit IS DISTINCT FROM d.unit AS changed
FROM valid_deliveries d LEFT JOIN fact_air_quality_measurement f USING (station_sk, parameter, measurement_timestamp)
QUALIFY row_number() OVER (PARTITION BY station_sk, parameter, measurement_timestamp ORDER BY delivery_id DESC) = 1
