SELECT provider_name, station_id IS NOT NULL AS station_known,
       timezone('UTC', received_at)::DATE AS received_date, count(*) AS deliveries,
       count(*) FILTER (received_at > measurement_timestamp + INTERVAL 1 HOUR) AS late_deliveries,
       count(*) FILTER (received_at < measurement_timestamp) AS future_deliveries,
       max(epoch_us(received_at) - epoch_us(measurement_timestamp)) // 1000000 AS longest_delay_s
FROM (SELECT DISTINCT * FROM measurement_feed)
LEFT JOIN dim_station USING (station_sk)
GROUP BY ALL
