SELECT zone_id, datetime_utc, price_or_zero AS forecast_price,
    settled.* EXCLUDE (zone_id, datetime_utc, price_eur_mwh),
    settled.price_eur_mwh AS actual_price
FROM (WITH prices AS {current_actuals} SELECT * FROM {filled_statistics}) AS settled
JOIN {forward_fill} USING (zone_id, datetime_utc)
