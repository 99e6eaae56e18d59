-- Spread of main-sleep start times, counted from the noon before, and durations.
SELECT id, count(*) AS nights,
  stddev_samp(epoch_us(start_time - date_trunc('day', start_time - INTERVAL 12 HOUR) - INTERVAL 12 HOUR) / 6e7) AS start_std_minutes,
  stddev_samp(duration / 60000.0) AS duration_std_minutes
FROM sleep_episodes WHERE mainsleep = 'True' GROUP BY id
