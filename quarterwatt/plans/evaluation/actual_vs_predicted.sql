SELECT *, predicted - actual AS error
FROM (
    SELECT zone_id, datetime_utc, price AS actual,
        lag(price) OVER (PARTITION BY zone_id ORDER BY datetime_utc) AS predicted
    FROM {current_actuals}
)
WHERE error IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY datetime_utc)
    > floor(count(*) OVER (PARTITION BY zone_id) * 0.8::DOUBLE)
