"""Small market datasets for tests. All prices, files and payloads are synthetic, and many are deliberately corrupted."""

import json
import math
import random
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quarterwatt.columns import WEATHER_MEASURES
from quarterwatt.functions.clock import MINUTE, QUARTER_HOUR

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_KEY_FIELDS = {
    "row_id": pa.int64(),
    "zone_id": pa.int64(),
    "datetime_utc": _TIMESTAMP_TYPE,
}
_DATE_TIME_FIELDS = {
    "date_utc": pa.date32(),
    "hour_utc": pa.int32(),
    "minute_utc": pa.int32(),
}
_PRICE_FIELDS = {"price_eur_mwh": pa.float64()}
_SOURCE_FIELDS = {"zone_id": pa.int64(), "dataset": pa.string()}

SCHEMAS = {
    "imbalance_forecast": _KEY_FIELDS
    | _DATE_TIME_FIELDS
    | {"second_utc": pa.int32()}
    | _PRICE_FIELDS,
    "imbalance_actual": _KEY_FIELDS | _DATE_TIME_FIELDS | _PRICE_FIELDS,
    "dam_prices": _KEY_FIELDS | _DATE_TIME_FIELDS | _PRICE_FIELDS,
    "dam_latest": _KEY_FIELDS | _DATE_TIME_FIELDS | _PRICE_FIELDS,
    "weather_forecast": _KEY_FIELDS | dict.fromkeys(WEATHER_MEASURES, pa.float64()),
    "csv_files": {"file_id": pa.int64()} | _SOURCE_FIELDS | {"csv_text": pa.string()},
    "feed_polls": {"poll_id": pa.int64()}
    | _SOURCE_FIELDS
    | {"polled_at": _TIMESTAMP_TYPE, "payload": pa.string()},
    "prediction_requests": {
        "request_id": pa.int64(),
        "zone_id": pa.int64(),
        "requested_at": _TIMESTAMP_TYPE,
    },
}

HOT_ZONE, EPOCH_ZONE, STUCK_ZONE = 1, 3, -4
_ZONE_STARTS = {
    HOT_ZONE: datetime(2024, 3, 31, 21, tzinfo=UTC),
    2: datetime(2023, 12, 31, 20, tzinfo=UTC),
    EPOCH_ZONE: datetime(1969, 12, 31, 22, tzinfo=UTC),
    STUCK_ZONE: datetime(2024, 4, 6, 12, tzinfo=UTC),
}
_MINUTES_PER_ZONE = 420


def timestamp_at(time_of_day: str) -> datetime:
    """Return the UTC timestamp for the given time on Saturday, 2025-11-01."""
    return datetime.fromisoformat(f"2025-11-01 {time_of_day}+00:00")


def make_price_rows(
    start: datetime, step: timedelta, prices: Sequence[float | None], zone: int = 1
) -> list[dict]:
    """Build evenly spaced price rows using the source table column names."""
    return [
        {
            "row_id": zone * 1000 + index,
            "zone_id": zone,
            "datetime_utc": start + index * step,
            "price_eur_mwh": price,
        }
        for index, price in enumerate(prices)
    ]


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write each named table as a Parquet file and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_delivery_folder(data_dir: str, root: Path) -> str:
    """Write each `csv_files` row as a CSV file, partitioned by zone and dataset, and return the root path."""
    for file in pq.read_table(f"{data_dir}/csv_files.parquet").to_pylist():
        partition_dir = (
            root / f"zone_id={file['zone_id']}" / f"dataset={file['dataset']}"
        )
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / f"{file['file_id']}_prices.csv").write_bytes(
            (file["csv_text"] or "").encode()
        )
    return str(root)


def write_edge_case_market(output_dir: Path) -> str:
    """Write all tables with a skewed zone, a hot timestamp, pre-1970 timestamps, long gaps and malformed data."""
    rng = random.Random(7)
    hot_timestamp = _ZONE_STARTS[HOT_ZONE] + 45 * MINUTE
    burst = [
        (
            HOT_ZONE,
            hot_timestamp + timedelta(microseconds=70_001 * tick),
            rng.gauss(0, 9),
        )
        for tick in range(600)
    ]
    duplicates = [(HOT_ZONE, hot_timestamp, float(version)) for version in range(900)]
    sparse_zone_points = [
        (5, None, 1.0),
        (6, hot_timestamp, 2.0),
        *((7, hot_timestamp + step * MINUTE, None) for step in range(20)),
    ]
    forecasts = [
        *_series(rng, MINUTE, 0, _MINUTES_PER_ZONE),
        *burst,
        *duplicates,
        *sparse_zone_points,
    ]
    weather = _generate_versioned_rows(
        rng, list(_series(rng, 3 * QUARTER_HOUR, 90, _MINUTES_PER_ZONE))
    )
    for row in weather:
        row |= {
            name: _maybe_corrupt(rng, rng.uniform(-5, 30)) for name in WEATHER_MEASURES
        }
        row |= {"cloud_cover": 100.0, "surface_pressure": row["precipitation"]}
    return write_tables(
        output_dir,
        imbalance_forecast=_generate_versioned_rows(rng, forecasts),
        imbalance_actual=_generate_versioned_rows(
            rng,
            [
                *_series(rng, QUARTER_HOUR, -900, _MINUTES_PER_ZONE),
                (8, hot_timestamp, 0.0),
            ],
        ),
        dam_prices=_generate_versioned_rows(
            rng, list(_series(rng, QUARTER_HOUR, -900, _MINUTES_PER_ZONE - 120))
        ),
        dam_latest=_generate_versioned_rows(
            rng,
            [
                *_series(rng, 2 * QUARTER_HOUR, 150, _MINUTES_PER_ZONE + 60),
                *sparse_zone_points,
            ],
        ),
        weather_forecast=weather,
        csv_files=[
            {"file_id": index} | delivery
            for index, delivery in enumerate(_generate_deliveries(rng))
        ],
        feed_polls=_with_duplicates(
            rng,
            [
                {"poll_id": index} | poll
                for index, poll in enumerate(_generate_polls(rng))
            ],
        ),
        prediction_requests=[
            {"request_id": index} | request
            for index, request in enumerate(_generate_requests(rng))
        ],
    )


def _make_timestamp(zone: int, minute: float) -> datetime:
    """Convert a minute offset from the zone's start to a timestamp, inserting a three-day gap at minute 210."""
    return _ZONE_STARTS[zone] + minute * MINUTE + timedelta(days=3 * (minute >= 210))


def _maybe_corrupt(rng: random.Random, value: float) -> float | None:
    return (
        rng.choice([None, math.nan, math.inf, -math.inf, 0.0, -0.0])
        if rng.random() < 0.03
        else value
    )


def _generate_price(rng: random.Random, zone: int, minute: float) -> float:
    return (
        12.3
        if zone == STUCK_ZONE
        else round(80 * math.sin(minute / 50) + rng.gauss(0, 9), 3)
    )


def _series(
    rng: random.Random, step: timedelta, start_minute: int, end_minute: int
) -> Iterator[tuple]:
    for zone in _ZONE_STARTS:
        for minute in range(start_minute, end_minute, step // MINUTE):
            price = (
                None
                if zone == 2 and 100 <= minute < 140
                else _maybe_corrupt(rng, _generate_price(rng, zone, minute))
            )
            if rng.random() > 0.04:
                yield zone, _make_timestamp(
                    zone, minute + rng.choice([0] * 30 + [0.51])
                ), price
            if rng.random() < 0.05:
                yield zone, rng.choice(
                    [None, _make_timestamp(zone, minute)]
                ), rng.choice([None, price, 12.3])


def _generate_versioned_rows(rng: random.Random, points: list[tuple]) -> list[dict]:
    rng.shuffle(points)
    rows = []
    for row_id, (zone, timestamp, price) in enumerate(points):
        local_time = (timestamp or timestamp_at("00:00")) + timedelta(
            hours=rng.random() < 0.1
        )
        time_fields = {
            "date_utc": local_time.date(),
            "hour_utc": local_time.hour,
            "minute_utc": local_time.minute,
        }
        row = {
            "row_id": 3 * row_id - 50,
            "zone_id": zone,
            "datetime_utc": timestamp,
            "price_eur_mwh": price,
        }
        rows.append(
            row
            | time_fields
            | {"second_utc": rng.choice([None] + [local_time.second] * 9)}
        )
    return _with_duplicates(rng, rows)


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.sample(rows, len(rows) // 10)


def _format_timestamp_randomly(rng: random.Random, timestamp: datetime) -> str:
    if rng.random() < 0.02:
        return rng.choice(
            [
                "",
                "NaT",
                "2024-02-30 10:00:00",
                "2024-01-01 24:00:00",
                "2024-01-01",
                "2024-1-1 1:00:00",
            ]
        )
    local_time = timestamp.astimezone(
        timezone(timedelta(minutes=rng.choice([0, 60, -210])))
    )
    return rng.choice(
        [
            local_time.isoformat(),
            local_time.isoformat(" "),
            f"{timestamp:%F %T}",
            f"{timestamp:%FT%TZ}",
        ]
    )


def _generate_deliveries(rng: random.Random) -> Iterator[dict]:
    def generate_field(name: str, zone: int, minute: int) -> str:
        if name in ("datetime_utc", "date"):
            return _format_timestamp_randomly(rng, _make_timestamp(zone, minute))
        edge_case_numbers = [
            "",
            "NaN",
            "inf",
            "12,5",
            "1.25e+01",
            "−3",
            "+.5",
            "1e999",
            "0x1p3",
            "7d",
            "12.5 EUR",
        ]
        return (
            rng.choice(edge_case_numbers)
            if rng.random() < 0.03
            else str(_generate_price(rng, zone, minute))
        )

    def format_csv_line(values: list[str]) -> str:
        quoted_values = ('"' + value.replace('"', '""') + '"' for value in values)
        return ",".join(
            quoted if "," in value else rng.choice([quoted, value, f" {value} "])
            for value, quoted in zip(values, quoted_values)
        )

    for zone in _ZONE_STARTS:
        for dataset, step in {
            "forecast": 1,
            "actual": 15,
            "dam": 15,
            "weather": 15,
            "Forecast": 60,
        }.items():
            for start_minute in (0, 100, 60):
                columns = (
                    ["date", *WEATHER_MEASURES[1:]]
                    if dataset == "weather"
                    else ["datetime_utc", "price_eur_mwh"]
                )
                rng.shuffle(columns)
                lines = [format_csv_line(["note", *columns, columns[0]])]
                for minute in range(start_minute, start_minute + 130, step):
                    values = [
                        'a "made-up", 暂定 note',
                        *(generate_field(name, zone, minute) for name in columns),
                        "9",
                        "surplus",
                    ]
                    lines += [
                        format_csv_line(values[: rng.choice([2] + [len(values)] * 60)])
                    ] + [""] * (rng.random() < 0.05)
                text = rng.choice(["", "\ufeff", "\n"]) + rng.choice(
                    ["\n", "\r\n"]
                ).join([*lines, lines[1], lines[0]])
                yield {"zone_id": zone, "dataset": dataset, "csv_text": text}
    for text in (
        None,
        "",
        "\r\n",
        "datetime_utc,price_eur_mwh\n",
        "DATETIME_UTC,price_eur_mwh\n1,2",
        "datetime_utc\n \n",
    ):
        yield {"zone_id": 9, "dataset": "dam", "csv_text": text}


def _generate_polls(rng: random.Random) -> Iterator[dict]:
    def generate_record(zone: int, minute: int) -> object:
        if rng.random() < 0.01:
            return rng.choice([None, 5, "text", [1], {}])
        edge_case_prices = [None, "12.5", "NaN", True, [1], {"value": 2}, 7]
        price = (
            rng.choice(edge_case_prices)
            if rng.random() < 0.02
            else _generate_price(rng, zone, minute)
        )
        return {
            "imbalanceprice": price,
            "extra": {"a": []},
            "datetime": _format_timestamp_randomly(rng, _make_timestamp(zone, minute)),
        }

    for zone in _ZONE_STARTS:
        for dataset, step in {"forecast": 1, "actual": 15, "actual_live": 15}.items():
            for latest_minute in (
                120,
                225,
                *range(
                    _MINUTES_PER_ZONE - 30,
                    _MINUTES_PER_ZONE + 31,
                    15 if step > 1 else 5,
                ),
            ):
                minutes = [latest_minute - lag * step for lag in (*range(21), 3)]
                valid_json = json.dumps(
                    {
                        "total_count": 22,
                        "results": [
                            generate_record(zone, minute) for minute in minutes
                        ],
                    }
                )
                invalid_payloads = [
                    valid_json[:-9],
                    valid_json + " x",
                    valid_json + "]",
                    f"{valid_json},{valid_json}",
                    f"[{valid_json}]",
                ]
                invalid_payloads += [
                    None,
                    "",
                    '{"results": []}',
                    '{"results": 3}',
                    "<html>",
                ]
                for payload in [valid_json, rng.choice(invalid_payloads)][
                    : 1 + (rng.random() < 0.4)
                ]:
                    yield {
                        "zone_id": zone,
                        "dataset": dataset,
                        "polled_at": _make_timestamp(zone, latest_minute + 0.5),
                        "payload": payload,
                    }
    single_record_payload = json.dumps(
        {"results": [{"datetime": "2025-11-01T12:00:00Z", "imbalanceprice": 1.5}]}
    )
    yield {
        "zone_id": 6,
        "dataset": "forecast",
        "polled_at": timestamp_at("12:01"),
        "payload": single_record_payload,
    }


def _generate_requests(rng: random.Random) -> Iterator[dict]:
    for zone in _ZONE_STARTS:
        minutes = [
            *(rng.uniform(-20, _MINUTES_PER_ZONE + 60) for _ in range(60)),
            0,
            3,
            45,
            45,
            46,
            120,
            139,
            209.99,
        ]
        yield from (
            {"zone_id": zone, "requested_at": _make_timestamp(zone, minute)}
            for minute in minutes
        )
    yield from (
        {"zone_id": zone, "requested_at": timestamp_at("12:00")} for zone in (6, 7, 99)
    )
    yield {"zone_id": HOT_ZONE, "requested_at": None}
