"""Time series analyses. A series consists of the readings of one pollutant at one station."""
