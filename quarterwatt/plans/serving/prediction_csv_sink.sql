WITH answers AS {baseline_predictions}
SELECT request_id, 'current_forecast' AS type, zone_id,
    cutoff AS datetime_utc, current_price AS price_eur_mwh FROM answers
UNION ALL
SELECT request_id, 'prediction', zone_id, target_time, predicted_price FROM answers
