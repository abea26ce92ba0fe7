WITH newest AS (
    SELECT poll_id, max(datetime_utc) AS stamp
    FROM {json_records_extract}
    WHERE price_eur_mwh IS NOT NULL
    GROUP BY poll_id
)
SELECT zone_id, dataset,
    count(*) AS polls,
    count(*) - count(stamp) AS unusable_polls,
    avg(epoch(polled_at) - epoch(stamp)) AS mean_age_seconds,
    max(epoch(polled_at) - epoch(stamp)) AS max_age_seconds,
    max(stamp) AS newest_stamp
FROM (SELECT DISTINCT poll_id, zone_id, dataset, polled_at FROM feed_polls) LEFT JOIN newest USING (poll_id)
GROUP BY zone_id, dataset
