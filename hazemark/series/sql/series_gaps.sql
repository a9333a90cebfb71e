WITH spacings AS (
    SELECT station_sk, parameter,
           lag(measurement_timestamp) OVER (PARTITION BY station_sk, parameter ORDER BY measurement_timestamp)
               AS gap_start,
           measurement_timestamp AS gap_end, epoch_us(gap_end) - epoch_us(gap_start) AS spacing_us
    FROM fact_air_quality_measurement
    QUALIFY gap_start IS NOT NULL
), usual AS (
    SELECT station_sk, parameter, spacing_us AS usual_spacing_us
    FROM spacings
    GROUP BY station_sk, parameter, spacing_us
    QUALIFY row_number() OVER (PARTITION BY station_sk, parameter ORDER BY count(*) DESC, spacing_us) = 1
)
SELECT station_sk, parameter, gap_start, gap_end, usual_spacing_us
FROM spacings JOIN usual USING (station_sk, parameter)
WHERE spacing_us > 3 * usual_spacing_us
