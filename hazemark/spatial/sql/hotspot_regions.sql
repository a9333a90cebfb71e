-- uses: dated_facts, placed_stations
WITH RECURSIVE marked AS (
    SELECT DISTINCT measurement_date AS exceedance_date, floor(latitude * 8)::INTEGER AS cell_row,
           if(longitude = 180, -1440, floor(longitude * 8))::INTEGER AS cell_column
    FROM dated_facts JOIN placed_stations USING (station_sk)
    WHERE parameter = 'pm25' AND value > 25
), reached AS (
    SELECT *, cell_row AS other_row, cell_column AS other_column FROM marked
    UNION
    SELECT r.exceedance_date, r.cell_row, r.cell_column, m.cell_row, m.cell_column
    FROM reached r JOIN marked m USING (exceedance_date)
    WHERE abs(m.cell_row - other_row) <= 1 AND abs(m.cell_column - other_column) IN (0, 1, 2879)
)
SELECT exceedance_date, cell_row, cell_column, min(other_row) AS region_row,
       min([other_row, other_column])[2] AS region_column, count(*) AS region_cells
FROM reached
GROUP BY ALL
