-- The distances between stations whose latitudes are close enough for 10 km.
-- uses: placed_stations
SELECT a.station_sk, b.station_sk AS neighbour_sk,
       2 * 6371000 * asin(least(1, sqrt(
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
       ))) AS metres
FROM placed_stations a JOIN placed_stations b ON b.latitude BETWEEN a.latitude - 0.1 AND a.latitude + 0.1
WHERE a.station_sk <> b.station_sk
