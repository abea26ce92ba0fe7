SELECT zone_id, dataset,
    coalesce(records.position, 0) AS position, records.position IS NOT NULL AS ok, datetime_utc, price_eur_mwh
FROM (SELECT zone_id, dataset, max(poll_id) AS poll_id FROM feed_polls GROUP BY ALL)
LEFT JOIN (SELECT * FROM {json_records_extract} WHERE position < 20) AS records USING (zone_id, dataset, poll_id)
