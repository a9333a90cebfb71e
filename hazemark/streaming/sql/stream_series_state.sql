-- uses: complete_deliveries
SELECT station_sk, parameter, max(measurement_timestamp) AS latest_timestamp,
       last(value ORDER BY measurement_timestamp, delivery_id) AS latest_value, count(*) AS deliveries,
       count(*) FILTER (received_at > measurement_timestamp + INTERVAL 1 HOUR) AS late_deliveries
FROM complete_deliveries
GROUP BY ALL
