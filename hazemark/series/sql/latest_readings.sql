SELECT *, measurement_timestamp < TIMESTAMPTZ '2024-01-24 00:00:00Z' AS is_stale
FROM fact_air_quality_measurement
QUALIFY row_number() OVER (PARTITION BY station_sk, parameter ORDER BY measurement_timestamp DESC) = 1
