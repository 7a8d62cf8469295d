-- Stays with null or NaN numbers set to 0 and null text set to 'Unknown'.
SELECT coalesce(unnamed_0_2, 0) AS unnamed_0_2, coalesce(unnamed_0_1, 0) AS unnamed_0_1, coalesce(unnamed_0, 0) AS unnamed_0,
       coalesce(datetime, 'Unknown') AS datetime, coalesce(nullif(start_time, 'NaN'::DOUBLE), 0) AS start_time,
       coalesce(nullif(turnaroundtime_s, 'NaN'::DOUBLE), 0) AS turnaroundtime_s,
       coalesce(start_datetime, 'Unknown') AS start_datetime, coalesce(end_datetime, 'Unknown') AS end_datetime,
       coalesce(mode_s_hex, 'Unknown') AS mode_s_hex, coalesce(callsign, 'Unknown') AS callsign,
       coalesce(flight_type, 'Unknown') AS flight_type, coalesce(haul_type, 'Unknown') AS haul_type,
       coalesce(Class, 'Unknown') AS Class, coalesce(cloud_quant_layer_0, 'Unknown') AS cloud_quant_layer_0,
       coalesce(nullif(cloud_height_layer_0, 'NaN'::DOUBLE), 0) AS cloud_height_layer_0,
       coalesce(nullif(windspeed_kts, 'NaN'::DOUBLE), 0) AS windspeed_kts, coalesce(nullif(base_viz_m, 'NaN'::DOUBLE), 0) AS base_viz_m,
       coalesce(nullif(temp_c, 'NaN'::DOUBLE), 0) AS temp_c, coalesce(nullif(qnh_hpa, 'NaN'::DOUBLE), 0) AS qnh_hpa,
       coalesce(nullif(gust_kts, 'NaN'::DOUBLE), 0) AS gust_kts, coalesce(split, 'Unknown') AS split
FROM {{stays_stacked}} s
