-- uses: dated_facts
SELECT station_sk, parameter, hour_start, (sum(count(*)) OVER period)::BIGINT AS reading_count,
       (count(*) OVER period)::INTEGER AS hours_covered,
       (round((sum(sum(value)) OVER period * 10000)::BIGINT / (100 * reading_count)) / 100)::DECIMAL(10, 2)
           AS mean_value
FROM dated_facts
GROUP BY station_sk, parameter, hour_start
WINDOW period AS (PARTITION BY station_sk, parameter ORDER BY epoch(hour_start) RANGE 23 * 3600 PRECEDING)
