-- Monthly weather profile per station from the cleaned reports.
SELECT station, CAST(date_trunc('month', datetime) AS DATE) AS month, count(*) AS reports,
       avg(windspeed_kts) AS mean_wind_kts,
       sum(CASE WHEN base_viz_m = 9999.0 THEN 1 ELSE 0 END) / count(*) AS censored_share,
       min(base_viz_m) AS min_viz_m
FROM {{met_clean}} m WHERE datetime IS NOT NULL GROUP BY station, month
