SELECT *, forecast_price - target_actual_price AS error FROM {next_bucket_label_join} WHERE error IS NOT NULL
