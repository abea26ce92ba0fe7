SELECT zone_id, dataset, datetime_utc, price_eur_mwh, file_id
FROM {csv_series_scan}
QUALIFY row_number() OVER (PARTITION BY zone_id, dataset, datetime_utc ORDER BY file_id DESC, line_no DESC) = 1
