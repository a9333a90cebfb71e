-- uses: placed_facts
SELECT CASE grouping(country_code, locality_sk, station_sk)
           WHEN 0 THEN 'station' WHEN 1 THEN 'locality' WHEN 3 THEN 'country' ELSE 'world' END AS group_level,
       parameter, date_trunc('month', measurement_date)::DATE AS month_start, country_code, locality_sk, station_sk,
       count(*) AS reading_count, count(DISTINCT station_sk) AS station_count,
       (round((sum(value) * 10000)::BIGINT / (100 * count(*))) / 100)::DECIMAL(10, 2) AS mean_value,
       max(value) AS max_value
FROM placed_facts
GROUP BY parameter, month_start, ROLLUP (country_code, locality_sk, station_sk)
