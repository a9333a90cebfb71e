-- uses: monitored_series
SELECT *, false AS inserted FROM ctrl_parameter_high_watermark
UNION ALL
SELECT *, NULL, true FROM monitored_series ANTI JOIN ctrl_parameter_high_watermark USING (station_sk, parameter_sk)
