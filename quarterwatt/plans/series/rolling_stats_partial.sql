SELECT zone_id, datetime_utc, price AS price_eur_mwh,
    (count(price) OVER recent)::INTEGER AS price_count,
        avg(price) OVER recent AS mean_15,
        stddev_samp(price) OVER recent AS std_15
FROM {current_actuals}
WINDOW recent AS (PARTITION BY zone_id ORDER BY datetime_utc ROWS 14 PRECEDING)
