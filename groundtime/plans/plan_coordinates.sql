-- Origin and destination coordinates of every flight plan.
SELECT p.unnamed_0, p.origin, p.dest, o.lat AS origin_lat, o.lon AS origin_lon, d.lat AS dest_lat, d.lon AS dest_lon
FROM flight_plans p
LEFT JOIN {{airport_first}} o ON o.icao_code = p.origin
LEFT JOIN {{airport_first}} d ON d.icao_code = p.dest
