-- Standardise six stay columns by training mean and population deviation.
WITH t AS (SELECT avg(nullif(turnaroundtime_s, 'NaN'::DOUBLE)) AS turnaroundtime_s_c, CASE WHEN coalesce(stddev_pop(nullif(turnaroundtime_s, 'NaN'::DOUBLE)), 0) = 0 THEN 1.0 ELSE stddev_pop(nullif(turnaroundtime_s, 'NaN'::DOUBLE)) END AS turnaroundtime_s_s,
         avg(nullif(cloud_height_layer_0, 'NaN'::DOUBLE)) AS cloud_height_layer_0_c, CASE WHEN coalesce(stddev_pop(nullif(cloud_height_layer_0, 'NaN'::DOUBLE)), 0) = 0 THEN 1.0 ELSE stddev_pop(nullif(cloud_height_layer_0, 'NaN'::DOUBLE)) END AS cloud_height_layer_0_s,
         avg(nullif(windspeed_kts, 'NaN'::DOUBLE)) AS windspeed_kts_c, CASE WHEN coalesce(stddev_pop(nullif(windspeed_kts, 'NaN'::DOUBLE)), 0) = 0 THEN 1.0 ELSE stddev_pop(nullif(windspeed_kts, 'NaN'::DOUBLE)) END AS windspeed_kts_s,
         avg(nullif(base_viz_m, 'NaN'::DOUBLE)) AS base_viz_m_c, CASE WHEN coalesce(stddev_pop(nullif(base_viz_m, 'NaN'::DOUBLE)), 0) = 0 THEN 1.0 ELSE stddev_pop(nullif(base_viz_m, 'NaN'::DOUBLE)) END AS base_viz_m_s,
         avg(nullif(temp_c, 'NaN'::DOUBLE)) AS temp_c_c, CASE WHEN coalesce(stddev_pop(nullif(temp_c, 'NaN'::DOUBLE)), 0) = 0 THEN 1.0 ELSE stddev_pop(nullif(temp_c, 'NaN'::DOUBLE)) END AS temp_c_s,
         avg(nullif(qnh_hpa, 'NaN'::DOUBLE)) AS qnh_hpa_c, CASE WHEN coalesce(stddev_pop(nullif(qnh_hpa, 'NaN'::DOUBLE)), 0) = 0 THEN 1.0 ELSE stddev_pop(nullif(qnh_hpa, 'NaN'::DOUBLE)) END AS qnh_hpa_s
  FROM stay_train)
SELECT s.unnamed_0_2, s.split,
       (nullif(s.turnaroundtime_s, 'NaN'::DOUBLE) - t.turnaroundtime_s_c) / t.turnaroundtime_s_s AS turnaroundtime_s,
       (nullif(s.cloud_height_layer_0, 'NaN'::DOUBLE) - t.cloud_height_layer_0_c) / t.cloud_height_layer_0_s AS cloud_height_layer_0,
       (nullif(s.windspeed_kts, 'NaN'::DOUBLE) - t.windspeed_kts_c) / t.windspeed_kts_s AS windspeed_kts,
       (nullif(s.base_viz_m, 'NaN'::DOUBLE) - t.base_viz_m_c) / t.base_viz_m_s AS base_viz_m,
       (nullif(s.temp_c, 'NaN'::DOUBLE) - t.temp_c_c) / t.temp_c_s AS temp_c,
       (nullif(s.qnh_hpa, 'NaN'::DOUBLE) - t.qnh_hpa_c) / t.qnh_hpa_s AS qnh_hpa
FROM {{stays_stacked}} s, t
