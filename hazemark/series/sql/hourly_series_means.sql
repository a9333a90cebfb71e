-- uses: dated_facts
SELECT station_sk, parameter, hour_start,
       (round((sum(value) * 10000)::BIGINT / count(*)) / 10000)::DECIMAL(10, 4) AS value
FROM dated_facts
GROUP BY ALL
