-- uses: dated_facts
SELECT station_sk, count(*) AS days_with_data, count(*) FILTER (complete) AS complete_days,
       count(*) FILTER (complete AND above) AS days_above, max(mean_value) FILTER (complete) AS worst_daily_mean
FROM (
    SELECT station_sk, count(DISTINCT hour_start) >= 18 AS complete, sum(value) > 25 * count(*) AS above,
           (round((sum(value) * 10000)::BIGINT / (100 * count(*))) / 100)::DECIMAL(10, 2) AS mean_value
    FROM dated_facts
    WHERE parameter = 'pm25'
    GROUP BY station_sk, measurement_date
)
GROUP BY station_sk
