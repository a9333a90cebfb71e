SELECT station_sk, parameter, f.unit, count(*) AS reading_count,
       min(measurement_timestamp) AS first_reading, max(measurement_timestamp) AS last_reading
FROM fact_air_quality_measurement f
ANTI JOIN config_parameter_to_monitor p ON p.parameter_name = f.parameter AND p.unit = f.unit
GROUP BY ALL
