WITH forecasts AS {current_forecasts},
actuals AS {current_actuals},
dam AS {current_dam}
SELECT * FROM {minute_rows} WHERE COLUMNS(*) IS NOT NULL
