-- Integer codes of six text columns learned from the training stays; unseen values get -1.
WITH s AS {{stays_stacked}},
v AS (SELECT split, unnamed_0_2, coalesce(mode_s_hex, 'Unknown') AS c_hex, coalesce(callsign, 'Unknown') AS c_callsign,
             coalesce(flight_type, 'Unknown') AS c_intl, coalesce(haul_type, 'Unknown') AS c_long,
             coalesce(cloud_quant_layer_0, 'Unknown') AS c_cloud, coalesce(Class, 'Unknown') AS c_type FROM s),
k1 AS (SELECT x, row_number() OVER (ORDER BY x) - 1 AS code FROM (SELECT DISTINCT c_hex AS x FROM v WHERE split = 'train')),
k2 AS (SELECT x, row_number() OVER (ORDER BY x) - 1 AS code FROM (SELECT DISTINCT c_callsign AS x FROM v WHERE split = 'train')),
k3 AS (SELECT x, row_number() OVER (ORDER BY x) - 1 AS code FROM (SELECT DISTINCT c_intl AS x FROM v WHERE split = 'train')),
k4 AS (SELECT x, row_number() OVER (ORDER BY x) - 1 AS code FROM (SELECT DISTINCT c_long AS x FROM v WHERE split = 'train')),
k5 AS (SELECT x, row_number() OVER (ORDER BY x) - 1 AS code FROM (SELECT DISTINCT c_cloud AS x FROM v WHERE split = 'train')),
k6 AS (SELECT x, row_number() OVER (ORDER BY x) - 1 AS code FROM (SELECT DISTINCT c_type AS x FROM v WHERE split = 'train'))
SELECT unnamed_0_2, split, CAST(coalesce(k1.code, -1) AS INTEGER) AS hex, CAST(coalesce(k2.code, -1) AS INTEGER) AS callsign,
       CAST(coalesce(k3.code, -1) AS INTEGER) AS international, CAST(coalesce(k4.code, -1) AS INTEGER) AS long_haul,
       CAST(coalesce(k5.code, -1) AS INTEGER) AS cloud_det_lay_0, CAST(coalesce(k6.code, -1) AS INTEGER) AS type
FROM v LEFT JOIN k1 ON k1.x = c_hex LEFT JOIN k2 ON k2.x = c_callsign LEFT JOIN k3 ON k3.x = c_intl
       LEFT JOIN k4 ON k4.x = c_long LEFT JOIN k5 ON k5.x = c_cloud LEFT JOIN k6 ON k6.x = c_type
