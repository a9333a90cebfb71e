WITH centred AS (
    SELECT station_sk, parameter, measurement_timestamp, value,
           quantile_disc(value, 0.5) OVER (PARTITION BY station_sk, parameter) AS median_value
    FROM fact_air_quality_measurement
)
SELECT *, (quantile_disc(abs(value - median_value), 0.5) OVER (PARTITION BY station_sk, parameter))::DECIMAL(12, 4)
              AS median_deviation
FROM centred
QUALIFY median_deviation > 0 AND abs(value - median_value) > 10 * median_deviation
