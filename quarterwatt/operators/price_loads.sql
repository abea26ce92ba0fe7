-- Every raw row of the four price tables, with non-finite prices made null.
SELECT table_name, row_id, zone_id, datetime_utc, CASE WHEN isfinite(price_eur_mwh) THEN price_eur_mwh END AS price
FROM (
    SELECT 'imbalance_forecast' AS table_name, * FROM imbalance_forecast
    UNION ALL BY NAME SELECT 'imbalance_actual' AS table_name, * FROM imbalance_actual
    UNION ALL BY NAME SELECT 'dam_prices' AS table_name, * FROM dam_prices
    UNION ALL BY NAME SELECT 'dam_latest' AS table_name, * FROM dam_latest
)
