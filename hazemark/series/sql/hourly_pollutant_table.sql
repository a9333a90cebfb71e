-- uses: hourly_series_means
SELECT station_sk, hour_start,
       max(value) FILTER (parameter = 'pm25') AS pm25, max(value) FILTER (parameter = 'no2') AS no2,
       max(value) FILTER (parameter = 'pm10') AS pm10, max(value) FILTER (parameter = 'o3') AS o3
FROM hourly_series_means
WHERE parameter IN ('pm25', 'no2', 'pm10', 'o3')
GROUP BY ALL
