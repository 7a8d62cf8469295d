-- Raw rows that later jobs cannot use fully, once per reason.
WITH codes AS (SELECT DISTINCT icao_code FROM airports),
adsb AS (
  SELECT *, substr(FRN73TMRPDateTimeOfMessageRec, 4, 3) AS m FROM adsb_messages
  WHERE FRN140GHGeometricHeight IS NULL AND FRN145FLFlightLevel IS NULL
),
timed AS (
  SELECT *, try_strptime(substr(FRN73TMRPDateTimeOfMessageRec, 8, 4) || '-' || m || '-'
    || substr(FRN73TMRPDateTimeOfMessageRec, 1, 2) || ' ' || substr(FRN73TMRPDateTimeOfMessageRec, 13, 8), '%Y-%b-%d %H:%M:%S') AS t
  FROM adsb
)
SELECT DISTINCT * FROM (
  SELECT 'radar' AS source, unnamed_0 AS row_id, 'no_aircraft' AS reason FROM radar_returns WHERE mode_s_hex IS NULL
  UNION ALL SELECT 'radar', unnamed_0, 'no_climb_rate' FROM radar_returns WHERE climb_rate_calc IS NULL OR isnan(climb_rate_calc)
  UNION ALL SELECT 'radar', unnamed_0, 'bad_time' FROM radar_returns WHERE try_cast(datetime_utc AS TIMESTAMP) IS NULL
  UNION ALL SELECT 'adsb', unnamed_0, 'no_aircraft' FROM adsb WHERE FRN80TATargetAddress IS NULL
  UNION ALL SELECT 'adsb', unnamed_0, 'bad_time' FROM timed
    WHERE t IS NULL OR m NOT IN ('Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec')
  UNION ALL SELECT 'met', unnamed_0_1, 'bad_time' FROM met_obs WHERE try_strptime(datetime, '%Y-%m-%d %H:%M:%S') IS NULL
  UNION ALL SELECT 'met', unnamed_0_1, 'high_wind' FROM met_obs WHERE windspeed_kts >= 50 AND NOT isnan(windspeed_kts)
  UNION ALL SELECT 'plan', unnamed_0, 'no_callsign' FROM flight_plans WHERE callsign IS NULL
  UNION ALL SELECT 'plan', unnamed_0, 'unknown_airport' FROM flight_plans
    WHERE origin IS NULL OR dest IS NULL OR origin NOT IN (SELECT icao_code FROM codes WHERE icao_code IS NOT NULL)
      OR dest NOT IN (SELECT icao_code FROM codes WHERE icao_code IS NOT NULL)
)
