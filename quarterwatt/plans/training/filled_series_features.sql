WITH prices AS {current_forecasts}
SELECT * FROM {filled_statistics}
