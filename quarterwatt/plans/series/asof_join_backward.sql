SELECT f.zone_id, f.datetime_utc, f.price AS forecast_price,
    d.datetime_utc AS dam_time, d.price AS dam_price, f.price - d.price AS forecast_vs_dam
FROM {current_forecasts} AS f
ASOF LEFT JOIN {current_dam} AS d ON d.zone_id = f.zone_id AND d.datetime_utc <= f.datetime_utc
