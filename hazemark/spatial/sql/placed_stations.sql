SELECT * FROM dim_station WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
