SELECT table_name, zone_id, datetime_utc,
    count(*) AS row_count, count(DISTINCT row_id) AS versions, min(price) AS min_price, max(price) AS max_price,
    max(row_id) AS kept_row_id, arg_max_null(price, row_id) AS kept_price
FROM {price_loads}
WHERE table_name <> 'dam_latest' AND datetime_utc IS NOT NULL
GROUP BY table_name, zone_id, datetime_utc
HAVING count(*) > 1
