WITH counts AS (
    SELECT 'imbalance_forecast' AS table_name, count(*) AS row_count,
        count(CASE WHEN coalesce(COLUMNS(*)::VARCHAR, 'nan') LIKE '%nan' THEN 1 END)
    FROM imbalance_forecast
    UNION ALL BY NAME
    SELECT 'imbalance_actual' AS table_name, count(*) AS row_count,
        count(CASE WHEN coalesce(COLUMNS(*)::VARCHAR, 'nan') LIKE '%nan' THEN 1 END)
    FROM imbalance_actual
    UNION ALL BY NAME
    SELECT 'dam_prices' AS table_name, count(*) AS row_count,
        count(CASE WHEN coalesce(COLUMNS(*)::VARCHAR, 'nan') LIKE '%nan' THEN 1 END)
    FROM dam_prices
    UNION ALL BY NAME
    SELECT 'dam_latest' AS table_name, count(*) AS row_count,
        count(CASE WHEN coalesce(COLUMNS(*)::VARCHAR, 'nan') LIKE '%nan' THEN 1 END)
    FROM dam_latest
    UNION ALL BY NAME
    SELECT 'weather_forecast' AS table_name, count(*) AS row_count,
        count(CASE WHEN coalesce(COLUMNS(*)::VARCHAR, 'nan') LIKE '%nan' THEN 1 END)
    FROM weather_forecast
)
SELECT table_name, column_name,
    CASE
        WHEN column_name IN ('row_id', 'zone_id') THEN 'bigint'
        WHEN column_name IN ('hour_utc', 'minute_utc', 'second_utc') THEN 'int'
        WHEN column_name = 'datetime_utc' THEN 'timestamp'
        WHEN column_name = 'date_utc' THEN 'date'
        ELSE 'double'
    END AS data_type,
    row_count,
    missing_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE missing_count)
