SELECT f.*
FROM {next_bucket_label_join} AS f
SEMI JOIN imbalance_actual AS a ON a.zone_id = f.zone_id AND a.datetime_utc = f.target_timestamp
