SELECT table_name, zone_id,
    count(price) AS price_count, avg(price) AS mean_price, stddev_samp(price) AS std_price, min(price) AS min_price,
    quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS p50, quantile_cont(price, 0.75) AS p75,
    max(price) AS max_price
FROM {price_loads}
WHERE table_name <> 'dam_latest'
GROUP BY table_name, zone_id
