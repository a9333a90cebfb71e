SELECT *, timezone('UTC', measurement_timestamp)::DATE AS measurement_date,
       timezone('UTC', date_trunc('hour', timezone('UTC', measurement_timestamp))) AS hour_start
FROM fact_air_quality_measurement
