SELECT DISTINCT * FROM measurement_feed
