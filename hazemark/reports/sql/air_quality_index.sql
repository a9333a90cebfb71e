WITH scales(parameter, listed, hours, limits) AS (
    VALUES ('pm25', 1, 24, [10, 20, 25, 50, 75]), ('pm10', 2, 24, [20, 40, 50, 100, 150]),
           ('no2', 3, 1, [40, 90, 120, 230, 340]), ('o3', 4, 1, [50, 100, 130, 240, 380])
), hourly AS (
    SELECT station_sk, parameter, date_trunc('hour', timezone('UTC', measurement_timestamp)) AS hour_start,
           sum(value) AS total, count(*) AS readings
    FROM fact_air_quality_measurement WHERE value BETWEEN 0 AND 1000 GROUP BY ALL
), levels AS (
    SELECT station_sk, parameter, listed, limits, own.hour_start, sum(pooled.total) AS total, sum(pooled.readings) AS readings
    FROM hourly own JOIN scales USING (parameter) JOIN hourly pooled USING (station_sk, parameter)
    WHERE date_diff('hour', pooled.hour_start, own.hour_start) BETWEEN 0 AND hours - 1
    GROUP BY ALL
), bands AS (
    SELECT *, 1 + len(list_filter(limits, lambda bound: bound * readings < total)) AS band FROM levels
)
SELECT locality_sk, hour_start::DATE AS measurement_date, max(band)::INTEGER AS index_band,
       first(parameter ORDER BY band DESC, listed) AS main_pollutant,
       first(station_sk ORDER BY band DESC, listed, station_sk) AS worst_station_sk,
       count(DISTINCT hour_start)::INTEGER AS hours_rated,
       (count(DISTINCT hour_start) FILTER (band >= 4))::INTEGER AS poor_hours
FROM bands JOIN dim_station USING (station_sk)
GROUP BY ALL
