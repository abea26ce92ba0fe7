SELECT file_id, line_no::INTEGER AS line_no, zone_id, dataset,
    stamps[list_position(header, 'datetime_utc')] AS datetime_utc,
    numbers[list_position(header, 'price_eur_mwh')] AS price_eur_mwh
FROM {delivered_lines}
WHERE dataset IN ('forecast', 'actual', 'dam') AND list_contains(header, 'price_eur_mwh') AND datetime_utc IS NOT NULL
