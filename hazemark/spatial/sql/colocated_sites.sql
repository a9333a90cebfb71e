-- uses: station_distances
WITH RECURSIVE reached AS (
    SELECT station_sk, station_sk AS other FROM dim_station
    UNION
    SELECT r.station_sk, d.neighbour_sk FROM reached r JOIN station_distances d ON d.station_sk = r.other
    WHERE metres <= 200
)
SELECT station_sk, min(other) AS site_sk, count(*) AS site_size FROM reached GROUP BY station_sk
