WITH priced AS (
    SELECT *,
        lag(price) OVER series AS previous,
        row_number() OVER series <= floor(count(*) OVER (PARTITION BY zone_id) * 0.8::DOUBLE) AS trains
    FROM {current_actuals}
    WHERE price IS NOT NULL
    WINDOW series AS (PARTITION BY zone_id ORDER BY datetime_utc)
), fitted AS (
    SELECT zone_id, min(price) AS train_min, coalesce(nullif(max(price) - min(price), 0), 1) AS train_range
    FROM priced
    WHERE trains
    GROUP BY zone_id
)
SELECT zone_id, datetime_utc, train_min, train_range,
    (price - train_min) / train_range AS scaled,
    (previous - train_min) / train_range AS predicted_scaled,
    price AS actual,
    previous AS predicted
FROM priced JOIN fitted USING (zone_id)
WHERE NOT trains
