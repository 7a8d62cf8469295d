-- The min-max scaled modelling table: trimmed stays with codes, weather and calendar features.
WITH k AS (SELECT s.* FROM {{stays_stacked}} s JOIN {{trimmed_targets}} t USING (unnamed_0_2)),
c0 AS (SELECT x, row_number() OVER (ORDER BY x) - 1 AS code FROM (SELECT DISTINCT coalesce(mode_s_hex, 'Unknown') AS x FROM k WHERE split = 'train')),
c1 AS (SELECT x, row_number() OVER (ORDER BY x) - 1 AS code FROM (SELECT DISTINCT coalesce(callsign, 'Unknown') AS x FROM k WHERE split = 'train')),
c2 AS (SELECT x, row_number() OVER (ORDER BY x) - 1 AS code FROM (SELECT DISTINCT coalesce(flight_type, 'Unknown') AS x FROM k WHERE split = 'train')),
c3 AS (SELECT x, row_number() OVER (ORDER BY x) - 1 AS code FROM (SELECT DISTINCT coalesce(haul_type, 'Unknown') AS x FROM k WHERE split = 'train')),
c4 AS (SELECT x, row_number() OVER (ORDER BY x) - 1 AS code FROM (SELECT DISTINCT coalesce(cloud_quant_layer_0, 'Unknown') AS x FROM k WHERE split = 'train')),
c5 AS (SELECT x, row_number() OVER (ORDER BY x) - 1 AS code FROM (SELECT DISTINCT coalesce(Class, 'Unknown') AS x FROM k WHERE split = 'train')),
k0 AS (SELECT *, try_strptime(start_datetime, '%Y-%m-%d %H:%M:%S') AS a, try_strptime(end_datetime, '%Y-%m-%d %H:%M:%S') AS b FROM k),
f AS (SELECT k.unnamed_0_2, k.split,
    k.turnaroundtime_s AS tt_s,
    CAST(coalesce(c0.code, -1) AS DOUBLE) AS hex,
    CAST(coalesce(c1.code, -1) AS DOUBLE) AS callsign,
    CAST(coalesce(c2.code, -1) AS DOUBLE) AS international,
    CAST(coalesce(c3.code, -1) AS DOUBLE) AS long_haul,
    CAST(coalesce(c4.code, -1) AS DOUBLE) AS cloud_det_lay_0,
    CAST(coalesce(c5.code, -1) AS DOUBLE) AS type,
    coalesce(nullif(k.cloud_height_layer_0, 'NaN'::DOUBLE), 0) AS cloud_h_lay_0,
    coalesce(nullif(k.windspeed_kts, 'NaN'::DOUBLE), 0) AS windspeed_kts,
    coalesce(nullif(k.base_viz_m, 'NaN'::DOUBLE), 0) AS base_viz_m,
    coalesce(nullif(k.temp_c, 'NaN'::DOUBLE), 0) AS temp_c,
    coalesce(nullif(k.qnh_hpa, 'NaN'::DOUBLE), 0) AS qnh_hpa,
    coalesce(CAST(month(a) AS DOUBLE), 0) AS start_month,
    coalesce(CAST(day(a) AS DOUBLE), 0) AS start_day,
    coalesce(CAST(sin(2 * pi() * hour(a) / 24) + 1 AS DOUBLE), 0) AS start_hour_sin,
    coalesce(CAST(cos(2 * pi() * hour(a) / 24) + 1 AS DOUBLE), 0) AS start_hour_cos,
    coalesce(CAST(sin(2 * pi() * minute(a) / 60) + 1 AS DOUBLE), 0) AS start_minute_sin,
    coalesce(CAST(cos(2 * pi() * minute(a) / 60) + 1 AS DOUBLE), 0) AS start_minute_cos,
    coalesce(CAST(sin(2 * pi() * second(a) / 60) + 1 AS DOUBLE), 0) AS start_second_sin,
    coalesce(CAST(cos(2 * pi() * second(a) / 60) + 1 AS DOUBLE), 0) AS start_second_cos,
    coalesce(CAST(month(b) AS DOUBLE), 0) AS end_month,
    coalesce(CAST(day(b) AS DOUBLE), 0) AS end_day,
    coalesce(CAST(sin(2 * pi() * hour(b) / 24) + 1 AS DOUBLE), 0) AS end_hour_sin,
    coalesce(CAST(cos(2 * pi() * hour(b) / 24) + 1 AS DOUBLE), 0) AS end_hour_cos,
    coalesce(CAST(sin(2 * pi() * minute(b) / 60) + 1 AS DOUBLE), 0) AS end_minute_sin,
    coalesce(CAST(cos(2 * pi() * minute(b) / 60) + 1 AS DOUBLE), 0) AS end_minute_cos,
    coalesce(CAST(sin(2 * pi() * second(b) / 60) + 1 AS DOUBLE), 0) AS end_second_sin,
    coalesce(CAST(cos(2 * pi() * second(b) / 60) + 1 AS DOUBLE), 0) AS end_second_cos
  FROM k0 k LEFT JOIN c0 ON c0.x = coalesce(k.mode_s_hex, 'Unknown') LEFT JOIN c1 ON c1.x = coalesce(k.callsign, 'Unknown') LEFT JOIN c2 ON c2.x = coalesce(k.flight_type, 'Unknown') LEFT JOIN c3 ON c3.x = coalesce(k.haul_type, 'Unknown') LEFT JOIN c4 ON c4.x = coalesce(k.cloud_quant_layer_0, 'Unknown') LEFT JOIN c5 ON c5.x = coalesce(k.Class, 'Unknown')),
m AS (SELECT
    min(tt_s) AS tt_s_lo, CASE WHEN max(tt_s) - min(tt_s) = 0 THEN 1.0 ELSE max(tt_s) - min(tt_s) END AS tt_s_w,
    min(hex) AS hex_lo, CASE WHEN max(hex) - min(hex) = 0 THEN 1.0 ELSE max(hex) - min(hex) END AS hex_w,
    min(callsign) AS callsign_lo, CASE WHEN max(callsign) - min(callsign) = 0 THEN 1.0 ELSE max(callsign) - min(callsign) END AS callsign_w,
    min(international) AS international_lo, CASE WHEN max(international) - min(international) = 0 THEN 1.0 ELSE max(international) - min(international) END AS international_w,
    min(long_haul) AS long_haul_lo, CASE WHEN max(long_haul) - min(long_haul) = 0 THEN 1.0 ELSE max(long_haul) - min(long_haul) END AS long_haul_w,
    min(cloud_det_lay_0) AS cloud_det_lay_0_lo, CASE WHEN max(cloud_det_lay_0) - min(cloud_det_lay_0) = 0 THEN 1.0 ELSE max(cloud_det_lay_0) - min(cloud_det_lay_0) END AS cloud_det_lay_0_w,
    min(type) AS type_lo, CASE WHEN max(type) - min(type) = 0 THEN 1.0 ELSE max(type) - min(type) END AS type_w,
    min(cloud_h_lay_0) AS cloud_h_lay_0_lo, CASE WHEN max(cloud_h_lay_0) - min(cloud_h_lay_0) = 0 THEN 1.0 ELSE max(cloud_h_lay_0) - min(cloud_h_lay_0) END AS cloud_h_lay_0_w,
    min(windspeed_kts) AS windspeed_kts_lo, CASE WHEN max(windspeed_kts) - min(windspeed_kts) = 0 THEN 1.0 ELSE max(windspeed_kts) - min(windspeed_kts) END AS windspeed_kts_w,
    min(base_viz_m) AS base_viz_m_lo, CASE WHEN max(base_viz_m) - min(base_viz_m) = 0 THEN 1.0 ELSE max(base_viz_m) - min(base_viz_m) END AS base_viz_m_w,
    min(temp_c) AS temp_c_lo, CASE WHEN max(temp_c) - min(temp_c) = 0 THEN 1.0 ELSE max(temp_c) - min(temp_c) END AS temp_c_w,
    min(qnh_hpa) AS qnh_hpa_lo, CASE WHEN max(qnh_hpa) - min(qnh_hpa) = 0 THEN 1.0 ELSE max(qnh_hpa) - min(qnh_hpa) END AS qnh_hpa_w,
    min(start_month) AS start_month_lo, CASE WHEN max(start_month) - min(start_month) = 0 THEN 1.0 ELSE max(start_month) - min(start_month) END AS start_month_w,
    min(start_day) AS start_day_lo, CASE WHEN max(start_day) - min(start_day) = 0 THEN 1.0 ELSE max(start_day) - min(start_day) END AS start_day_w,
    min(start_hour_sin) AS start_hour_sin_lo, CASE WHEN max(start_hour_sin) - min(start_hour_sin) = 0 THEN 1.0 ELSE max(start_hour_sin) - min(start_hour_sin) END AS start_hour_sin_w,
    min(start_hour_cos) AS start_hour_cos_lo, CASE WHEN max(start_hour_cos) - min(start_hour_cos) = 0 THEN 1.0 ELSE max(start_hour_cos) - min(start_hour_cos) END AS start_hour_cos_w,
    min(start_minute_sin) AS start_minute_sin_lo, CASE WHEN max(start_minute_sin) - min(start_minute_sin) = 0 THEN 1.0 ELSE max(start_minute_sin) - min(start_minute_sin) END AS start_minute_sin_w,
    min(start_minute_cos) AS start_minute_cos_lo, CASE WHEN max(start_minute_cos) - min(start_minute_cos) = 0 THEN 1.0 ELSE max(start_minute_cos) - min(start_minute_cos) END AS start_minute_cos_w,
    min(start_second_sin) AS start_second_sin_lo, CASE WHEN max(start_second_sin) - min(start_second_sin) = 0 THEN 1.0 ELSE max(start_second_sin) - min(start_second_sin) END AS start_second_sin_w,
    min(start_second_cos) AS start_second_cos_lo, CASE WHEN max(start_second_cos) - min(start_second_cos) = 0 THEN 1.0 ELSE max(start_second_cos) - min(start_second_cos) END AS start_second_cos_w,
    min(end_month) AS end_month_lo, CASE WHEN max(end_month) - min(end_month) = 0 THEN 1.0 ELSE max(end_month) - min(end_month) END AS end_month_w,
    min(end_day) AS end_day_lo, CASE WHEN max(end_day) - min(end_day) = 0 THEN 1.0 ELSE max(end_day) - min(end_day) END AS end_day_w,
    min(end_hour_sin) AS end_hour_sin_lo, CASE WHEN max(end_hour_sin) - min(end_hour_sin) = 0 THEN 1.0 ELSE max(end_hour_sin) - min(end_hour_sin) END AS end_hour_sin_w,
    min(end_hour_cos) AS end_hour_cos_lo, CASE WHEN max(end_hour_cos) - min(end_hour_cos) = 0 THEN 1.0 ELSE max(end_hour_cos) - min(end_hour_cos) END AS end_hour_cos_w,
    min(end_minute_sin) AS end_minute_sin_lo, CASE WHEN max(end_minute_sin) - min(end_minute_sin) = 0 THEN 1.0 ELSE max(end_minute_sin) - min(end_minute_sin) END AS end_minute_sin_w,
    min(end_minute_cos) AS end_minute_cos_lo, CASE WHEN max(end_minute_cos) - min(end_minute_cos) = 0 THEN 1.0 ELSE max(end_minute_cos) - min(end_minute_cos) END AS end_minute_cos_w,
    min(end_second_sin) AS end_second_sin_lo, CASE WHEN max(end_second_sin) - min(end_second_sin) = 0 THEN 1.0 ELSE max(end_second_sin) - min(end_second_sin) END AS end_second_sin_w,
    min(end_second_cos) AS end_second_cos_lo, CASE WHEN max(end_second_cos) - min(end_second_cos) = 0 THEN 1.0 ELSE max(end_second_cos) - min(end_second_cos) END AS end_second_cos_w
  FROM f WHERE split = 'train')
SELECT f.unnamed_0_2, f.split,
       (f.tt_s - m.tt_s_lo) / m.tt_s_w AS tt_s,
       (f.hex - m.hex_lo) / m.hex_w AS hex,
       (f.callsign - m.callsign_lo) / m.callsign_w AS callsign,
       (f.international - m.international_lo) / m.international_w AS international,
       (f.long_haul - m.long_haul_lo) / m.long_haul_w AS long_haul,
       (f.cloud_det_lay_0 - m.cloud_det_lay_0_lo) / m.cloud_det_lay_0_w AS cloud_det_lay_0,
       (f.type - m.type_lo) / m.type_w AS type,
       (f.cloud_h_lay_0 - m.cloud_h_lay_0_lo) / m.cloud_h_lay_0_w AS cloud_h_lay_0,
       (f.windspeed_kts - m.windspeed_kts_lo) / m.windspeed_kts_w AS windspeed_kts,
       (f.base_viz_m - m.base_viz_m_lo) / m.base_viz_m_w AS base_viz_m,
       (f.temp_c - m.temp_c_lo) / m.temp_c_w AS temp_c,
       (f.qnh_hpa - m.qnh_hpa_lo) / m.qnh_hpa_w AS qnh_hpa,
       (f.start_month - m.start_month_lo) / m.start_month_w AS start_month,
       (f.start_day - m.start_day_lo) / m.start_day_w AS start_day,
       (f.start_hour_sin - m.start_hour_sin_lo) / m.start_hour_sin_w AS start_hour_sin,
       (f.start_hour_cos - m.start_hour_cos_lo) / m.start_hour_cos_w AS start_hour_cos,
       (f.start_minute_sin - m.start_minute_sin_lo) / m.start_minute_sin_w AS start_minute_sin,
       (f.start_minute_cos - m.start_minute_cos_lo) / m.start_minute_cos_w AS start_minute_cos,
       (f.start_second_sin - m.start_second_sin_lo) / m.start_second_sin_w AS start_second_sin,
       (f.start_second_cos - m.start_second_cos_lo) / m.start_second_cos_w AS start_second_cos,
       (f.end_month - m.end_month_lo) / m.end_month_w AS end_month,
       (f.end_day - m.end_day_lo) / m.end_day_w AS end_day,
       (f.end_hour_sin - m.end_hour_sin_lo) / m.end_hour_sin_w AS end_hour_sin,
       (f.end_hour_cos - m.end_hour_cos_lo) / m.end_hour_cos_w AS end_hour_cos,
       (f.end_minute_sin - m.end_minute_sin_lo) / m.end_minute_sin_w AS end_minute_sin,
       (f.end_minute_cos - m.end_minute_cos_lo) / m.end_minute_cos_w AS end_minute_cos,
       (f.end_second_sin - m.end_second_sin_lo) / m.end_second_sin_w AS end_second_sin,
       (f.end_second_cos - m.end_second_cos_lo) / m.end_second_cos_w AS end_second_cos
FROM f, m
