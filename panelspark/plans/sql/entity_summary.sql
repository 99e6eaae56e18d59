-- Per participant statistics of each heart-rate-variability measure.
SELECT id,
  avg(rmssd) AS rmssd_mean, stddev_samp(rmssd) AS rmssd_std, min(rmssd) AS rmssd_min, max(rmssd) AS rmssd_max,
  avg(coverage) AS coverage_mean, stddev_samp(coverage) AS coverage_std, min(coverage) AS coverage_min, max(coverage) AS coverage_max,
  avg(low_frequency) AS low_frequency_mean, stddev_samp(low_frequency) AS low_frequency_std, min(low_frequency) AS low_frequency_min, max(low_frequency) AS low_frequency_max,
  avg(high_frequency) AS high_frequency_mean, stddev_samp(high_frequency) AS high_frequency_std, min(high_frequency) AS high_frequency_min, max(high_frequency) AS high_frequency_max
FROM hrv_details GROUP BY id
