-- uses: dated_facts
SELECT station_sk, parameter, count(*) AS day_count,
       regr_slope(daily_mean, measurement_date - DATE '2024-01-01') AS slope_per_day, avg(daily_mean) AS mean_level
FROM (SELECT station_sk, parameter, measurement_date, avg(value) AS daily_mean
      FROM dated_facts WHERE value BETWEEN 0 AND 1000 GROUP BY ALL)
GROUP BY ALL
HAVING count(*) >= 7
