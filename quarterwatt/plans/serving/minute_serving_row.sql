WITH published AS MATERIALIZED (
    SELECT * FROM {json_records_extract}
    WHERE datetime_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zone_id, dataset, datetime_utc ORDER BY poll_id DESC, position) = 1
),
forecasts AS (SELECT zone_id, datetime_utc, price_eur_mwh AS price FROM published WHERE dataset = 'forecast'),
actuals AS (SELECT zone_id, datetime_utc, price_eur_mwh AS price FROM published WHERE dataset = 'actual'),
dam AS (
    SELECT zone_id, datetime_utc, arg_max_null(price, row_id) AS price
    FROM {price_loads}
    WHERE table_name = 'dam_latest' AND datetime_utc IS NOT NULL
    GROUP BY ALL
)
SELECT *
FROM (SELECT * FROM {minute_rows} QUALIFY datetime_utc = max(datetime_utc) OVER (PARTITION BY zone_id))
WHERE COLUMNS(* EXCLUDE (target_actual_price)) IS NOT NULL
