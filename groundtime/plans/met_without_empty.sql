-- Weather reports without the column that is null in every row.
SELECT unnamed_0_1, unnamed_0, station, datetime, base_viz_m, windspeed_kts, wind_rose_dir, wind_dir_deg,
       temp_c, dewpoint_c, qnh_hpa, cloud_quant_layer_0, cloud_height_layer_0, cloud_quant_layer_1,
       cloud_height_layer_1, present_weather
FROM met_obs
