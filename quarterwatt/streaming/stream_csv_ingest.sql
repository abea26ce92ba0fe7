SELECT * FROM {csv_history_load}
