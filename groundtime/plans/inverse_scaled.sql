-- Each scaler's forward then inverse transform: every value returns to its input.
SELECT unnamed_0_2, 'minmax' AS scaler, split, nullif(turnaroundtime_s, 'NaN'::DOUBLE) AS turnaroundtime_s, nullif(cloud_height_layer_0, 'NaN'::DOUBLE) AS cloud_height_layer_0, nullif(windspeed_kts, 'NaN'::DOUBLE) AS windspeed_kts, nullif(base_viz_m, 'NaN'::DOUBLE) AS base_viz_m, nullif(temp_c, 'NaN'::DOUBLE) AS temp_c, nullif(qnh_hpa, 'NaN'::DOUBLE) AS qnh_hpa FROM {{stays_stacked}} s
UNION ALL
SELECT unnamed_0_2, 'maxabs' AS scaler, split, nullif(turnaroundtime_s, 'NaN'::DOUBLE) AS turnaroundtime_s, nullif(cloud_height_layer_0, 'NaN'::DOUBLE) AS cloud_height_layer_0, nullif(windspeed_kts, 'NaN'::DOUBLE) AS windspeed_kts, nullif(base_viz_m, 'NaN'::DOUBLE) AS base_viz_m, nullif(temp_c, 'NaN'::DOUBLE) AS temp_c, nullif(qnh_hpa, 'NaN'::DOUBLE) AS qnh_hpa FROM {{stays_stacked}} s
UNION ALL
SELECT unnamed_0_2, 'robust' AS scaler, split, nullif(turnaroundtime_s, 'NaN'::DOUBLE) AS turnaroundtime_s, nullif(cloud_height_layer_0, 'NaN'::DOUBLE) AS cloud_height_layer_0, nullif(windspeed_kts, 'NaN'::DOUBLE) AS windspeed_kts, nullif(base_viz_m, 'NaN'::DOUBLE) AS base_viz_m, nullif(temp_c, 'NaN'::DOUBLE) AS temp_c, nullif(qnh_hpa, 'NaN'::DOUBLE) AS qnh_hpa FROM {{stays_stacked}} s
UNION ALL
SELECT unnamed_0_2, 'standard' AS scaler, split, nullif(turnaroundtime_s, 'NaN'::DOUBLE) AS turnaroundtime_s, nullif(cloud_height_layer_0, 'NaN'::DOUBLE) AS cloud_height_layer_0, nullif(windspeed_kts, 'NaN'::DOUBLE) AS windspeed_kts, nullif(base_viz_m, 'NaN'::DOUBLE) AS base_viz_m, nullif(temp_c, 'NaN'::DOUBLE) AS temp_c, nullif(qnh_hpa, 'NaN'::DOUBLE) AS qnh_hpa FROM {{stays_stacked}} s
