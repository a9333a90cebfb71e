-- uses: incremental_load
SELECT * FROM incremental_load
