WITH lines AS (
    SELECT file_id, zone_id, dataset, line_no > 0 AS is_data,
        stamps[list_position(header, 'datetime_utc')] AS stamp,
        coalesce(texts[list_position(header, 'price_eur_mwh')], '') AS price_text,
        numbers[list_position(header, 'price_eur_mwh')] AS price
    FROM {delivered_lines}
    WHERE dataset IN ('forecast', 'actual', 'dam') AND list_has_all(header, ['datetime_utc', 'price_eur_mwh'])
)
SELECT file_id, zone_id, dataset,
    count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (is_data AND stamp IS NULL) AS bad_stamps,
    count(*) FILTER (is_data AND price_text = '') AS missing_prices,
    count(*) FILTER (is_data AND price_text <> '' AND price IS NULL) AS bad_prices,
    min(stamp) AS first_stamp,
    max(stamp) AS last_stamp,
    bad_stamps = 0 AS strict_ok
FROM lines
GROUP BY file_id, zone_id, dataset
