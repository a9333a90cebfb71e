-- uses: dated_facts
SELECT * FROM dated_facts JOIN dim_station USING (station_sk) JOIN dim_locality USING (locality_sk)
