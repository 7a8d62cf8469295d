-- Max-abs scale six stay columns with training statistics.
WITH t AS (SELECT 0.0 AS turnaroundtime_s_c, CASE WHEN coalesce(max(abs(nullif(turnaroundtime_s, 'NaN'::DOUBLE))), 0) = 0 THEN 1.0 ELSE max(abs(nullif(turnaroundtime_s, 'NaN'::DOUBLE))) END AS turnaroundtime_s_s,
         0.0 AS cloud_height_layer_0_c, CASE WHEN coalesce(max(abs(nullif(cloud_height_layer_0, 'NaN'::DOUBLE))), 0) = 0 THEN 1.0 ELSE max(abs(nullif(cloud_height_layer_0, 'NaN'::DOUBLE))) END AS cloud_height_layer_0_s,
         0.0 AS windspeed_kts_c, CASE WHEN coalesce(max(abs(nullif(windspeed_kts, 'NaN'::DOUBLE))), 0) = 0 THEN 1.0 ELSE max(abs(nullif(windspeed_kts, 'NaN'::DOUBLE))) END AS windspeed_kts_s,
         0.0 AS base_viz_m_c, CASE WHEN coalesce(max(abs(nullif(base_viz_m, 'NaN'::DOUBLE))), 0) = 0 THEN 1.0 ELSE max(abs(nullif(base_viz_m, 'NaN'::DOUBLE))) END AS base_viz_m_s,
         0.0 AS temp_c_c, CASE WHEN coalesce(max(abs(nullif(temp_c, 'NaN'::DOUBLE))), 0) = 0 THEN 1.0 ELSE max(abs(nullif(temp_c, 'NaN'::DOUBLE))) END AS temp_c_s,
         0.0 AS qnh_hpa_c, CASE WHEN coalesce(max(abs(nullif(qnh_hpa, 'NaN'::DOUBLE))), 0) = 0 THEN 1.0 ELSE max(abs(nullif(qnh_hpa, 'NaN'::DOUBLE))) END AS qnh_hpa_s
  FROM stay_train)
SELECT s.unnamed_0_2, s.split,
       (nullif(s.turnaroundtime_s, 'NaN'::DOUBLE) - t.turnaroundtime_s_c) / t.turnaroundtime_s_s AS turnaroundtime_s,
       (nullif(s.cloud_height_layer_0, 'NaN'::DOUBLE) - t.cloud_height_layer_0_c) / t.cloud_height_layer_0_s AS cloud_height_layer_0,
       (nullif(s.windspeed_kts, 'NaN'::DOUBLE) - t.windspeed_kts_c) / t.windspeed_kts_s AS windspeed_kts,
       (nullif(s.base_viz_m, 'NaN'::DOUBLE) - t.base_viz_m_c) / t.base_viz_m_s AS base_viz_m,
       (nullif(s.temp_c, 'NaN'::DOUBLE) - t.temp_c_c) / t.temp_c_s AS temp_c,
       (nullif(s.qnh_hpa, 'NaN'::DOUBLE) - t.qnh_hpa_c) / t.qnh_hpa_s AS qnh_hpa
FROM {{stays_stacked}} s, t
