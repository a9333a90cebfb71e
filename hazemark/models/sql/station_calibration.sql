-- uses: dated_facts
WITH hours AS (
    SELECT station_sk, avg(value) AS x,
           avg(avg(value)) OVER (PARTITION BY locality_sk, hour_start
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS y
    FROM dated_facts JOIN dim_station USING (station_sk)
    WHERE parameter = 'pm25' AND value BETWEEN 0 AND 1000
    GROUP BY station_sk, locality_sk, hour_start
)
SELECT station_sk, count(*) AS hour_count, avg(x) AS own_mean, avg(y) AS peer_mean,
       if(round(least(max(x) - min(x), max(y) - min(y)), 10) >= 0.0001, regr_slope(y, x), NULL) AS slope,
       if(slope IS NULL, NULL, corr(y, x)) AS correlation
FROM hours
WHERE y IS NOT NULL
GROUP BY station_sk
HAVING count(*) >= 24
