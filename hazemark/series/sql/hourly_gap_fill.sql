-- uses: hourly_series_means
WITH spans AS (
    SELECT *, lead(value) OVER by_hour AS next_value,
           (epoch_us(lead(hour_start) OVER by_hour) - epoch_us(hour_start)) // 3600000000 AS span
    FROM hourly_series_means
    WINDOW by_hour AS (PARTITION BY station_sk, parameter ORDER BY hour_start)
)
SELECT *, false AS is_filled FROM hourly_series_means
UNION ALL
SELECT station_sk, parameter, hour_start + to_hours(step),
       (round(((value * span + (next_value - value) * step) * 10000)::BIGINT / span) / 10000)::DECIMAL(10, 4), true
FROM (SELECT *, unnest(range(1, span)) AS step FROM spans WHERE span BETWEEN 2 AND 7)
