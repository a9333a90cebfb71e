-- uses: complete_deliveries
SELECT p.delivery_id AS pm25_delivery_id, n.delivery_id AS no2_delivery_id, station_sk, measurement_timestamp,
       p.value AS pm25_value, n.value AS no2_value
FROM complete_deliveries p JOIN complete_deliveries n USING (station_sk, measurement_timestamp)
WHERE p.parameter = 'pm25' AND n.parameter = 'no2'
