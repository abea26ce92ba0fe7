SELECT CASE WHEN grouping(zone_id) = 0 THEN 'zone' ELSE 'all' END AS scope, zone_id,
    count(*) AS pair_count, avg(abs(error)) AS mae, avg(error * error) AS mse, sqrt(mse) AS rmse
FROM {published_errors}
GROUP BY ROLLUP (zone_id)
