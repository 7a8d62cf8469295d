-- Coordinates per airport code from its lowest airport_id row.
SELECT icao_code, arg_min(latitude_deg, airport_id) AS lat, arg_min(longitude_deg, airport_id) AS lon
FROM (SELECT icao_code, airport_id, latitude_deg, longitude_deg FROM airports WHERE icao_code IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY icao_code ORDER BY airport_id) = 1)
GROUP BY icao_code
