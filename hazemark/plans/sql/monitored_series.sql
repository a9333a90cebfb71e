SELECT station_sk, unnest((SELECT list(parameter_sk) FROM config_parameter_to_monitor)) AS parameter_sk
FROM dim_station
