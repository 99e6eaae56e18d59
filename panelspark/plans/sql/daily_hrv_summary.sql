-- Daily heart-rate variability per participant.
SELECT id, day_in_study, avg(rmssd) AS hrv_rmssd_mean, stddev_samp(rmssd) AS hrv_rmssd_std,
  avg(low_frequency) AS hrv_low_freq, avg(high_frequency) AS hrv_high_freq
FROM hrv_details GROUP BY id, day_in_study
