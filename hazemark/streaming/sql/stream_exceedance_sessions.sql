WITH high AS (
    SELECT station_sk, measurement_timestamp AS moment, max(value) AS value,
           moment >= lag(moment) OVER (PARTITION BY station_sk ORDER BY moment) + INTERVAL 150 MINUTE AS after_pause
    FROM measurement_feed
    WHERE parameter = 'pm25' AND value > 25 AND station_sk IS NOT NULL AND measurement_timestamp IS NOT NULL
    GROUP BY station_sk, measurement_timestamp
)
SELECT station_sk, min(moment) AS spell_start, max(moment) AS spell_end, count(*) AS reading_count,
       max(value) AS peak_value
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY station_sk ORDER BY moment) AS spell FROM high)
GROUP BY station_sk, spell
