-- uses: placed_facts
SELECT station_sk, country_code, (sum(count(*)) OVER (PARTITION BY country_code))::BIGINT AS country_total,
       count(*) AS estimated_count
FROM placed_facts
WHERE parameter = 'pm25' AND value > 25
GROUP BY station_sk, country_code
QUALIFY estimated_count * 50 >= country_total
