-- Cleaned weather reports: index, redundant and all-null columns dropped, wind of 50 kt or more removed.
SELECT station, try_strptime(datetime, '%Y-%m-%d %H:%M:%S') AS datetime,
       CASE WHEN base_viz_m = '> 10k' THEN 9999.0 ELSE try_cast(base_viz_m AS DOUBLE) END AS base_viz_m,
       CASE WHEN isnan(windspeed_kts) THEN NULL ELSE windspeed_kts END AS windspeed_kts,
       wind_dir_deg, temp_c, dewpoint_c, qnh_hpa, cloud_quant_layer_0, cloud_height_layer_0,
       cloud_quant_layer_1, cloud_height_layer_1, present_weather
FROM met_obs
WHERE windspeed_kts IS NULL OR isnan(windspeed_kts) OR windspeed_kts < 50
