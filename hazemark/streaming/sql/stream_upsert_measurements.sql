-- uses: upsert_measurements
SELECT * FROM upsert_measurements
