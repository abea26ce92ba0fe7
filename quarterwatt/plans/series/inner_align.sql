SELECT zone_id, datetime_utc, f.price AS forecast_price, a.price AS actual_price
FROM {current_forecasts} AS f JOIN {current_actuals} AS a USING (zone_id, datetime_utc)
