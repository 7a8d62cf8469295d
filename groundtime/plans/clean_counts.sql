-- Rows read and kept per source by the four cleaning jobs.
SELECT 'radar' AS source, (SELECT count(*) FROM radar_returns) AS rows_in, (SELECT count(*) FROM {{radar_returns_clean}} r) AS rows_out
UNION ALL SELECT 'adsb', (SELECT count(*) FROM adsb_messages), (SELECT count(*) FROM {{adsb_ground_messages}} a)
UNION ALL SELECT 'met', (SELECT count(*) FROM met_obs), (SELECT count(*) FROM {{met_clean}} m)
UNION ALL SELECT 'plan', (SELECT count(*) FROM flight_plans), (SELECT count(*) FROM flight_plans)
