WITH forecasts AS {current_forecasts},
actuals AS {current_actuals},
dam AS {current_dam},
scaled AS (
    SELECT zone_id, datetime_utc, target_actual_price AS actual,
        min(target_actual_price) OVER whole AS label_min,
        coalesce(nullif(max(target_actual_price) OVER whole - label_min, 0), 1) AS label_range,
        [
            (actual - label_min) / label_range,
            (hour - min(hour) OVER whole)
                / coalesce(nullif(max(hour) OVER whole - min(hour) OVER whole, 0), 1),
            (forecast_price - min(forecast_price) OVER whole)
                / coalesce(nullif(max(forecast_price) OVER whole - min(forecast_price) OVER whole, 0), 1),
            (dam_price - min(dam_price) OVER whole)
                / coalesce(nullif(max(dam_price) OVER whole - min(dam_price) OVER whole, 0), 1),
            (dayofweek - min(dayofweek) OVER whole)
                / coalesce(nullif(max(dayofweek) OVER whole - min(dayofweek) OVER whole, 0), 1),
            (month - min(month) OVER whole)
                / coalesce(nullif(max(month) OVER whole - min(month) OVER whole, 0), 1),
            (is_weekend - min(is_weekend) OVER whole)
                / coalesce(nullif(max(is_weekend) OVER whole - min(is_weekend) OVER whole, 0), 1)
        ] AS channels,
        row_number() OVER (whole ORDER BY datetime_utc) - 61 AS sample_no,
        count(*) OVER whole - 60 AS samples
    FROM {minute_rows}
    WHERE target_actual_price + forecast_price + dam_price IS NOT NULL
    WINDOW whole AS (PARTITION BY zone_id)
)
SELECT zone_id, datetime_utc,
    list(channels) OVER (PARTITION BY zone_id ORDER BY datetime_utc ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
        AS inputs,
    channels[1] AS label,
    CASE
        WHEN sample_no < floor(samples * 0.7::DOUBLE) THEN 'train'
        WHEN sample_no < floor(samples * 0.85::DOUBLE) THEN 'validation'
        ELSE 'test'
    END AS split,
    actual, label_min, label_range
FROM scaled
QUALIFY len(inputs) = 60
