-- Cleaned flight plans: unterminated route lists closed, scs codes containing 255 nulled.
SELECT unnamed_0, callsign, origin, dest, milcivil, aircraft_type, eobt, filed_at,
       CASE WHEN route_grex IS NOT NULL AND NOT ends_with(route_grex, ']') THEN route_grex || ']' ELSE route_grex END AS route_grex,
       CASE WHEN contains(scs, '255') THEN NULL ELSE scs END AS scs
FROM flight_plans
