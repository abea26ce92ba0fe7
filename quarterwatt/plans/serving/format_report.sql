WITH changes AS (
    SELECT *,
        predicted_price - current_price AS change,
        CASE WHEN current_price = 0 THEN 0 ELSE change / current_price * 100 END AS percentage
    FROM {baseline_predictions}
)
SELECT request_id, zone_id,
    strftime(requested_at, '%Y%m%d_%H%M%S') AS run_stamp,
    strftime(target_time, '%H:%M - ') || strftime(target_time + INTERVAL 15 MINUTE, '%H:%M') AS period,
    replace(printf('%.2f EUR/MWh', current_price), '-0.00 ', '0.00 ') AS current_text,
    replace(printf('%.2f EUR/MWh', predicted_price), '-0.00 ', '0.00 ') AS predicted_text,
    replace(replace(printf('%.2f EUR/MWh (%.1f%%)', change, percentage), '-0.00 ', '0.00 '), '-0.0%', '0.0%')
        AS change_text,
    printf(
        'Imbalance price outlook for zone %d, run %s. Delivery %s UTC. '
            || 'Current price: %s. Predicted price: %s. Change: %s.',
        zone_id, run_stamp, period, current_text, predicted_text, change_text
    ) AS report
FROM changes
