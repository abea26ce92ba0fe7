WITH incoming AS (
    SELECT zone_id, dataset, datetime_utc, first(price_eur_mwh ORDER BY poll_id DESC, position) AS price
    FROM {json_records_extract}
    WHERE dataset IN ('forecast', 'actual') AND datetime_utc IS NOT NULL AND price_eur_mwh IS NOT NULL
    GROUP BY ALL
), kept AS (
    SELECT *, 'forecast' AS dataset FROM {current_forecasts}
    UNION ALL SELECT *, 'actual' FROM {current_actuals}
)
SELECT zone_id, dataset, datetime_utc,
    coalesce(incoming.price, kept.price) AS price_eur_mwh,
    CASE
        WHEN kept.zone_id IS NULL THEN 'inserted'
        WHEN incoming.price IS NOT NULL AND incoming.price IS DISTINCT FROM kept.price THEN 'updated'
        ELSE 'kept'
    END AS change
FROM kept FULL JOIN incoming USING (zone_id, dataset, datetime_utc)
