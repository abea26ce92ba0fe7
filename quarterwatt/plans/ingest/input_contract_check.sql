WITH required AS (
    SELECT DISTINCT zone_id, unnest(['forecast', 'actual', 'dam']) AS dataset FROM csv_files
), contents AS (
    SELECT file_id, any_value(header) AS header, max(line_no) AS data_lines FROM {delivered_lines} GROUP BY file_id
)
SELECT zone_id, dataset,
    count(file_id) AS files,
    count(file_id) FILTER (coalesce(data_lines, 0) = 0) AS empty_files,
    count(file_id) FILTER (NOT list_contains(header, 'datetime_utc')) AS no_time_files,
    count(file_id) FILTER (NOT list_contains(header, 'price_eur_mwh')) AS no_price_files,
    files > 0 AND empty_files + no_time_files + no_price_files = 0 AS passed
FROM required LEFT JOIN csv_files USING (zone_id, dataset) LEFT JOIN contents USING (file_id)
GROUP BY zone_id, dataset
