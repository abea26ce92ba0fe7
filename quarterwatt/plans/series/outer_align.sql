SELECT zone_id, datetime_utc, a.price AS actual_price, d.price AS dam_price, forecast_price
FROM {current_actuals} AS a
FULL JOIN {current_dam} AS d USING (zone_id, datetime_utc)
FULL JOIN (SELECT *, bucket_start AS datetime_utc FROM {resample_mean}) USING (zone_id, datetime_utc)
