SELECT *,
    date_trunc('minute', requested_at) AS cutoff,
    time_bucket(INTERVAL 15 MINUTE, requested_at) + INTERVAL 15 MINUTE AS target_time
FROM prediction_requests
WHERE requested_at IS NOT NULL
