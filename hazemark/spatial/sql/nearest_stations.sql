-- uses: station_distances
SELECT station_sk,
       (row_number() OVER (PARTITION BY station_sk ORDER BY round(metres), neighbour_sk))::INTEGER AS neighbour_rank,
       neighbour_sk, round(metres)::INTEGER AS distance_m
FROM station_distances
WHERE round(metres) <= 10000
QUALIFY neighbour_rank <= 3
