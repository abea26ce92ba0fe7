SELECT zone_id, datetime_utc, row_id, price_eur_mwh AS current_price
FROM {latest_row}
WHERE table_name = 'imbalance_forecast'
