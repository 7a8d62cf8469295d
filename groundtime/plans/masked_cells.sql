-- Training stays with every cell not in the default value list blanked.
SELECT unnamed_0_2 AS row_key, NULL::BIGINT AS unnamed_0_2, NULL::BIGINT AS unnamed_0_1, NULL::BIGINT AS unnamed_0,
  CASE WHEN datetime IN ('International','Long Haul','Commercial','OVC') THEN datetime END AS datetime,
  NULL::DOUBLE AS start_time, NULL::DOUBLE AS turnaroundtime_s,
  CASE WHEN start_datetime IN ('International','Long Haul','Commercial','OVC') THEN start_datetime END AS start_datetime,
  CASE WHEN end_datetime IN ('International','Long Haul','Commercial','OVC') THEN end_datetime END AS end_datetime,
  CASE WHEN mode_s_hex IN ('International','Long Haul','Commercial','OVC') THEN mode_s_hex END AS mode_s_hex,
  CASE WHEN callsign IN ('International','Long Haul','Commercial','OVC') THEN callsign END AS callsign,
  CASE WHEN flight_type IN ('International','Long Haul','Commercial','OVC') THEN flight_type END AS flight_type,
  CASE WHEN haul_type IN ('International','Long Haul','Commercial','OVC') THEN haul_type END AS haul_type,
  CASE WHEN Class IN ('International','Long Haul','Commercial','OVC') THEN Class END AS Class,
  CASE WHEN cloud_quant_layer_0 IN ('International','Long Haul','Commercial','OVC') THEN cloud_quant_layer_0 END AS cloud_quant_layer_0,
  NULL::DOUBLE AS cloud_height_layer_0, NULL::DOUBLE AS windspeed_kts, NULL::DOUBLE AS base_viz_m,
  NULL::DOUBLE AS temp_c, NULL::DOUBLE AS qnh_hpa, NULL::DOUBLE AS gust_kts
FROM stay_train
