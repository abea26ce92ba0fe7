SELECT zone_id, datetime_utc, inputs, label, split FROM {sequence_samples}
