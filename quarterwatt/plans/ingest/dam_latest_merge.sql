WITH incoming AS (
    SELECT zone_id, datetime_utc, arg_max(price_eur_mwh, row_id) AS price
    FROM dam_latest
    WHERE datetime_utc IS NOT NULL AND isfinite(price_eur_mwh)
    GROUP BY ALL
)
SELECT zone_id, datetime_utc,
    coalesce(incoming.price, kept.price) AS price_eur_mwh,
    CASE
        WHEN kept.zone_id IS NULL THEN 'inserted'
        WHEN incoming.price IS NOT NULL AND incoming.price IS DISTINCT FROM kept.price THEN 'updated'
        ELSE 'kept'
    END AS change
FROM {current_dam} AS kept FULL JOIN incoming USING (zone_id, datetime_utc)
