"""Column names shared across jobs."""

ZONE = "zone_id"
TIMESTAMP = "datetime_utc"
PRICE = "price_eur_mwh"
ROW_ID = "row_id"
DATASET = "dataset"
TABLE_NAME = "table_name"

FORECAST_PRICE = "forecast_price"
ACTUAL_PRICE = "actual_price"
DAM_PRICE = "dam_price"

TARGET_TIMESTAMP = "target_timestamp"
TARGET_PRICE = "target_actual_price"

ACTUAL = "actual"
PREDICTED = "predicted"

PRICE_DATASETS = ("forecast", "actual", "dam")

# Weather forecast measures, in the column order of the source files.
WEATHER_MEASURES = (
    "temperature_2m",
    "wind_speed_10m",
    "shortwave_radiation",
    "cloud_cover",
    "precipitation",
    "relative_humidity_2m",
    "surface_pressure",
)
