-- uses: complete_deliveries
SELECT * FROM complete_deliveries
QUALIFY row_number() OVER (PARTITION BY station_sk, parameter, measurement_timestamp ORDER BY delivery_id DESC) = 1
