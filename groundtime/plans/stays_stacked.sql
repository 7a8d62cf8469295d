-- Train and test stays stacked by column name with a split column.
SELECT unnamed_0_2, 'train' AS split, unnamed_0_1, unnamed_0, datetime, start_time, turnaroundtime_s, start_datetime,
       end_datetime, mode_s_hex, callsign, flight_type, haul_type, Class, cloud_quant_layer_0, cloud_height_layer_0,
       windspeed_kts, base_viz_m, temp_c, qnh_hpa, gust_kts FROM stay_train
UNION ALL
SELECT unnamed_0_2, 'test', unnamed_0_1, unnamed_0, datetime, start_time, turnaroundtime_s, start_datetime,
       end_datetime, mode_s_hex, callsign, flight_type, haul_type, Class, cloud_quant_layer_0, cloud_height_layer_0,
       windspeed_kts, base_viz_m, temp_c, qnh_hpa, gust_kts FROM stay_test
