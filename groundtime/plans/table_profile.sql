-- Type and non-null count of every column of the train and test stays.
WITH cols AS (
  SELECT 'train' AS split, column_name, column_type AS data_type FROM (DESCRIBE stay_train)
  UNION ALL SELECT 'test', column_name, column_type FROM (DESCRIBE stay_test)
), counts AS (
  SELECT 'train' AS split, (SELECT count(*) FROM stay_train) AS rows,
         unnest(map_keys(m)) AS column_name, unnest(map_values(m)) AS non_null
  FROM (SELECT map(['unnamed_0_2','unnamed_0_1','unnamed_0','datetime','start_time','turnaroundtime_s','start_datetime','end_datetime','mode_s_hex','callsign','flight_type','haul_type','Class','cloud_quant_layer_0','cloud_height_layer_0','windspeed_kts','base_viz_m','temp_c','qnh_hpa','gust_kts'],
        [count(unnamed_0_2),count(unnamed_0_1),count(unnamed_0),count(datetime),count(nullif(start_time,'NaN'::DOUBLE)),count(nullif(turnaroundtime_s,'NaN'::DOUBLE)),count(start_datetime),count(end_datetime),count(mode_s_hex),count(callsign),count(flight_type),count(haul_type),count(Class),count(cloud_quant_layer_0),count(nullif(cloud_height_layer_0,'NaN'::DOUBLE)),count(nullif(windspeed_kts,'NaN'::DOUBLE)),count(nullif(base_viz_m,'NaN'::DOUBLE)),count(nullif(temp_c,'NaN'::DOUBLE)),count(nullif(qnh_hpa,'NaN'::DOUBLE)),count(nullif(gust_kts,'NaN'::DOUBLE))]) AS m FROM stay_train)
  UNION ALL
  SELECT 'test', (SELECT count(*) FROM stay_test), unnest(map_keys(m)), unnest(map_values(m))
  FROM (SELECT map(['unnamed_0_2','unnamed_0_1','unnamed_0','datetime','start_time','turnaroundtime_s','start_datetime','end_datetime','mode_s_hex','callsign','flight_type','haul_type','Class','cloud_quant_layer_0','cloud_height_layer_0','windspeed_kts','base_viz_m','temp_c','qnh_hpa','gust_kts'],
        [count(unnamed_0_2),count(unnamed_0_1),count(unnamed_0),count(datetime),count(nullif(start_time,'NaN'::DOUBLE)),count(nullif(turnaroundtime_s,'NaN'::DOUBLE)),count(start_datetime),count(end_datetime),count(mode_s_hex),count(callsign),count(flight_type),count(haul_type),count(Class),count(cloud_quant_layer_0),count(nullif(cloud_height_layer_0,'NaN'::DOUBLE)),count(nullif(windspeed_kts,'NaN'::DOUBLE)),count(nullif(base_viz_m,'NaN'::DOUBLE)),count(nullif(temp_c,'NaN'::DOUBLE)),count(nullif(qnh_hpa,'NaN'::DOUBLE)),count(nullif(gust_kts,'NaN'::DOUBLE))]) AS m FROM stay_test)
)
SELECT c.split, c.column_name, lower(CASE c.data_type WHEN 'VARCHAR' THEN 'string' ELSE c.data_type END) AS data_type,
       n.non_null, n.rows
FROM cols c JOIN counts n ON n.split = c.split AND n.column_name = c.column_name
