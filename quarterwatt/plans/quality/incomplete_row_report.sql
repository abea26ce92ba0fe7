WITH forecasts AS {current_forecasts},
actuals AS {current_actuals},
dam AS {current_dam}
SELECT zone_id,
    count(*) AS forecast_rows,
    count(*) - count(forecast_price) AS no_price,
    count(*) - count(target_actual_price) AS no_label,
    count(*) - count(dam_price) AS no_dam,
    count(*) - count(forecast_rolling_std_15min) AS short_history,
    count(forecast_price + target_actual_price + dam_price + forecast_rolling_std_15min) AS complete_rows
FROM {minute_rows}
GROUP BY zone_id
