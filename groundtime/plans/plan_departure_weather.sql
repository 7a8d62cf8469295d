-- Latest cleaned weather report at each plan's origin within three hours before its off-block time.
WITH m AS (
  SELECT unnamed_0_1, station, try_strptime(datetime, '%Y-%m-%d %H:%M:%S') AS obs_time,
         CASE WHEN base_viz_m = '> 10k' THEN 9999.0 ELSE try_cast(base_viz_m AS DOUBLE) END AS base_viz_m,
         CASE WHEN isnan(windspeed_kts) THEN NULL ELSE windspeed_kts END AS windspeed_kts, temp_c, cloud_height_layer_0
  FROM met_obs WHERE windspeed_kts IS NULL OR isnan(windspeed_kts) OR windspeed_kts < 50
), p AS (SELECT unnamed_0, origin, try_strptime(eobt, '%Y-%m-%d %H:%M:%S') AS t FROM flight_plans),
j AS (
  SELECT p.unnamed_0, p.origin, m.obs_time, m.windspeed_kts, m.base_viz_m, m.temp_c, m.cloud_height_layer_0,
         row_number() OVER (PARTITION BY p.unnamed_0 ORDER BY m.obs_time DESC NULLS LAST, m.unnamed_0_1 DESC NULLS LAST) AS rn
  FROM p LEFT JOIN m ON m.station = p.origin AND m.obs_time IS NOT NULL AND m.obs_time <= p.t
                      AND epoch(p.t) - epoch(m.obs_time) <= 10800
)
SELECT unnamed_0, origin, obs_time, windspeed_kts, base_viz_m, temp_c, cloud_height_layer_0 FROM j WHERE rn = 1
