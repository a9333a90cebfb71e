-- uses: placed_facts
SELECT * EXCLUDE (measurement_date, hour_start, locality_sk) FROM placed_facts
