-- Main-sleep text flag as 1 / 0; other texts null.
SELECT log_id, mainsleep,
  CASE WHEN mainsleep = 'True' THEN 1 WHEN mainsleep = 'False' THEN 0 END AS mainsleep_flag
FROM sleep_episodes
