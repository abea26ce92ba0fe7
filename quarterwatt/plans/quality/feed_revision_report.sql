WITH moves AS (
    SELECT zone_id, dataset,
        abs(first(price_eur_mwh ORDER BY poll_id DESC, position)
            - first(price_eur_mwh ORDER BY poll_id, position)) AS moved
    FROM {json_records_extract}
    WHERE datetime_utc IS NOT NULL AND price_eur_mwh IS NOT NULL
    GROUP BY zone_id, dataset, datetime_utc
)
SELECT zone_id, dataset,
    count(*) AS stamps,
    count(*) FILTER (moved > 0) AS revised_stamps,
    avg(moved) FILTER (moved > 0) AS mean_revision,
    max(moved) FILTER (moved > 0) AS max_revision
FROM moves
GROUP BY zone_id, dataset
