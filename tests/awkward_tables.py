"""A small version of every input table, populated with edge cases.

All data, including the corrupted text, is synthetic.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from functools import cache
from pathlib import Path

from tests.support import add_file

# DST ends on the third day, and the default second load begins on the fourth.
START = datetime(2024, 10, 25)
# This local time does not exist in Europe/London because of the spring DST transition.
DST_GAP_TIME = datetime(2024, 3, 31, 1, 30)
HALF_HOUR = timedelta(minutes=30)

NUMBERS = [
    7,
    2.5,
    "12",
    " 12 ",
    "-1.5e2",
    "+.5",
    "2.0",
    "12d",
    "NaN",
    "1,204",
    "",
    "0x1f",
    None,
]
DATES = [
    "2024-10-26",
    "2024-6-1",
    "2023-12-31",
    "2024-02-30",
    " 2024-06-01",
    "01-JUN-2024",
    None,
]
TIMES = [
    "2024-10-26",
    "2024-10-26T00:30Z",
    "2024-03-31 01:30",
    "2024-10-26T23:59:59.9999999",
    "2024-10-27T01:10:00+01:00",
    "2024-10-26T22:15:07.25-05:30",
    "2024-10-26T24:00",
    "2024-02-30T10:00",
    "2024-10-26Z",
    "2024-10-26T10",
    "2024-10-26T10:00\n",
    "yesterday",
    "",
    None,
]
TEXTS = [
    "rain",
    "rain",
    "Rain",
    "rain ",
    "",
    "ciel dégagé",
    '"quoted"\nbroken \U0001f326',
    None,
]


def write_edge_case_tables(folder: Path) -> None:
    """Write each table as two files."""
    for table, rows in awkward_rows().items():
        add_file(folder, table, rows[::2])
        add_file(folder, table, rows[1::2])


@cache
def awkward_rows() -> dict[str, list[dict]]:
    """Return the edge-case rows for each table, in no particular order."""
    rng = random.Random(7)

    def assign_ids(
        id_column: str, rows: Iterator[dict], duplicates: int = 0
    ) -> list[dict]:
        records = list(rows)
        ids = rng.sample(range(-5, 10 * len(records)), len(records))
        records = [{id_column: row_id, **row} for row_id, row in zip(ids, records)]
        records += rng.choices(records, k=duplicates)
        return rng.sample(records, len(records))

    holidays = [
        date(2024, 10, 26),
        date(2024, 10, 26),
        date(2024, 10, 29),
        date(2024, 4, 1),
    ]
    return {
        "demand_readings": assign_ids("reading_id", _readings(rng), duplicates=80),
        "weather_obs": assign_ids("obs_id", _observations(rng), duplicates=30),
        "carbon_intervals": assign_ids("interval_id", _intervals(rng), duplicates=30),
        "feed_pages": assign_ids("page_id", _pages(rng)),
        "csv_uploads": assign_ids("upload_id", _uploads()),
        "stream_records": assign_ids("record_id", _telemetry(rng), duplicates=30),
        "prediction_log": assign_ids("prediction_id", _predictions(rng), duplicates=30),
        "scenarios": assign_ids("scenario_id", _scenarios(rng)),
        "lake_objects": list(_objects()),
        "cities": [
            {"city_id": 1, "city": "Ashby", "latitude": 52.7, "longitude": -1.5},
            {"city_id": 2, "city": "Ynys Môn"},
        ],
        "meters": [
            {"series_id": 1, "city_id": 2, "source_name": "a"},
            {"series_id": 2, "city_id": 1, "source_name": "A"},
            {"series_id": 3, "source_name": "a"},
            {"series_id": 4, "city_id": 1},
        ],
        "public_holidays": [{"holiday_date": day} for day in holidays],
        "school_terms": [
            {
                "term_name": "a",
                "starts_on": date(2024, 9, 2),
                "ends_on": date(2024, 10, 25),
            },
            {
                "term_name": "b",
                "starts_on": date(2024, 10, 1),
                "ends_on": date(2024, 10, 26),
            },
            {
                "term_name": "c",
                "starts_on": date(2024, 10, 30),
                "ends_on": date(2024, 10, 28),
            },
        ],
    }


def _maybe_missing(rng: random.Random, value: float) -> float | None:
    return rng.choices([value, None, math.nan], [36, 1, 1])[0]


def _readings(rng: random.Random) -> Iterator[dict]:
    def half_hourly_range(count: int, start: datetime = START) -> list[datetime]:
        return [start + step * HALF_HOUR for step in range(count)]

    def make_daily_profile(level: float):
        def sample_demand(ts: datetime) -> float | None:
            return _maybe_missing(
                rng, level * (1 + 0.3 * math.sin(ts.hour / 4) + rng.gauss(0, 0.01))
            )

        return sample_demand

    nine_days_us = 9 * 86_400 * 10**6
    irregular = [
        START + timedelta(microseconds=rng.randrange(nine_days_us)) for _ in range(330)
    ]
    duplicate_timestamps = [START + 60 * HALF_HOUR] * 200
    with_gaps = [
        ts for ts in half_hourly_range(400) if ts.day != 29 and rng.random() < 0.95
    ]
    series = [
        (1, irregular + duplicate_timestamps, make_daily_profile(3000)),
        (2, with_gaps + rng.choices(with_gaps, k=12), make_daily_profile(800)),
        (2, half_hourly_range(101), lambda ts: 0.1),
        (
            None,
            half_hourly_range(100, DST_GAP_TIME - 50 * HALF_HOUR),
            make_daily_profile(400),
        ),
        (3, half_hourly_range(30), lambda ts: None),
        (4, half_hourly_range(12), lambda ts: rng.choice([0.0, -0.0, -5.0, 900.0])),
        (9, half_hourly_range(1), make_daily_profile(50)),
    ]
    for series_id, (city_id, timestamps, demand_fn) in enumerate(series):
        for ts in timestamps:
            period = ts.hour * 2 + ts.minute // 30 + 1
            yield {
                "series_id": series_id,
                "city_id": rng.choices([city_id, None, 2], [98, 1, 1])[0],
                "settlement_date": ts.date(),
                "settlement_period": rng.choices(
                    [period, None, 0, 49, 70], [60, 1, 1, 2, 1]
                )[0],
                "ts": None if series_id < 2 and rng.random() < 0.02 else ts,
                "nd": demand_fn(ts),
                "tsd": _maybe_missing(rng, float(rng.randrange(3))),
                "england_wales_demand": (
                    _maybe_missing(rng, 1.0) if series_id % 2 else None
                ),
                "wind_generation": _maybe_missing(rng, rng.uniform(-1, 90)),
                "wind_capacity": rng.choice([0.0, 80.0, None]),
                "solar_generation": _maybe_missing(rng, 5.0),
                "solar_capacity": 20.0,
                "loaded_at": ts.replace(minute=0)
                + rng.choices([2, 180], [30, 1])[0] * HALF_HOUR,
            }


def _observations(rng: random.Random) -> Iterator[dict]:
    for city_id, hours in ((1, 200), (2, 150), (3, 3), (7, 2)):
        for hour in rng.choices(range(hours), k=hours):
            yield {
                "city_id": city_id,
                "ts": START + timedelta(hours=hour, minutes=rng.choice([0, 0, 0, 7])),
                "temperature_c": _maybe_missing(
                    rng, rng.choice([-3.5, 0, 9, 10, 18, 22, 30, 31.5])
                ),
                "humidity_percent": _maybe_missing(
                    rng, rng.choice([29.0, 30.0, 80.0, 81.0])
                ),
                "pressure_hpa": (
                    None if city_id == 2 else rng.choice([999, 1000, 1020, 1021])
                ),
                "wind_speed_ms": _maybe_missing(
                    rng, rng.choice([1.0, 2.0, 15.0, 16.0])
                ),
                "weather_description": None if city_id == 3 else rng.choice(TEXTS),
            }


def _intervals(rng: random.Random) -> Iterator[dict]:
    edge_cases = [
        timedelta(0),
        -HALF_HOUR,
        timedelta(microseconds=1),
        timedelta(days=900),
        None,
    ]
    for city_id, slots in ((1, 250), (2, 200), (7, 2)):
        for slot in rng.choices(range(slots), k=slots):
            start = (
                START
                + slot * HALF_HOUR
                + timedelta(minutes=rng.choices([0, 11], [9, 1])[0])
            )
            duration = rng.choice([HALF_HOUR] * 40 + [7 * HALF_HOUR] * 5 + edge_cases)
            yield {
                "city_id": city_id,
                "datetime_from": start,
                "datetime_to": None if duration is None else start + duration,
                "carbon_intensity_forecast": _maybe_missing(
                    rng, rng.choice([199.0, 200.0, 299.5, 300.0])
                ),
                "carbon_intensity_actual": rng.choice(
                    [None, math.nan, 90.0, 200.0, 300.0]
                ),
                "carbon_intensity_index": rng.choice([None, "low", "high"]),
                "fetched_at": START + timedelta(days=rng.randrange(3)),
            }


def _pages(rng: random.Random) -> Iterator[dict]:
    def sample_period():
        return rng.choice([1, 2, 48, 50, "3", "2.0", 2.5, -1, "x", None])

    def make_demand() -> dict:
        measures = {
            name: rng.choice(NUMBERS) for name in ("ND", "TSD", "ENGLAND_WALES_DEMAND")
        }
        return {
            "SETTLEMENT_DATE": rng.choice(DATES),
            "SETTLEMENT_PERIOD": sample_period(),
            **measures,
        }

    def make_balancing() -> dict:
        settlement = {
            "settlementDate": rng.choice(DATES),
            "settlementPeriod": sample_period(),
        }
        return {**settlement, "time": rng.choice(TIMES), "value": rng.choice(NUMBERS)}

    def make_carbon() -> dict:
        intensity = rng.choice(
            [None, {}, {"forecast": 120, "actual": 99.5, "index": "low"}]
        )
        return {
            "from": rng.choice(TIMES),
            "to": rng.choice(TIMES),
            "intensity": intensity,
        }

    def make_records(record_factory) -> list:
        return [record_factory() for _ in range(40)] + [None, {}]

    main = {"temp": 0, "humidity": 55.5, "pressure": 1001}
    payloads_by_feed = {
        "demand": [
            {"result": {"records": make_records(make_demand)}},
            {"result": {"records": []}},
        ],
        "balancing": [
            {"data": make_records(make_balancing), "other": [1]},
            {"data": None},
        ],
        "carbon": [{"data": make_records(make_carbon)}, {"data": []}],
        "weather": [
            {
                "main": main,
                "weather": [{"description": ""}],
                "wind": {"deg": 90},
                "visibility": 5,
            },
            {"main": main, "weather": [{}, {"description": "second"}]},
            {"main": {**main, "temp": None}, "weather": [{"description": "fog"}]},
        ],
        "Demand": [{"result": {"records": make_records(make_demand)}}],
    }
    for feed, payloads in payloads_by_feed.items():
        valid, *others = map(json.dumps, payloads)
        malformed = [
            valid[:-1],
            valid + " x",
            valid + valid,
            valid.replace('"', "'"),
            "<html>",
            " ",
            None,
        ]
        cases = [
            (200, 1, body) for body in (valid, f" {valid}\n", "{}", *others, *malformed)
        ]
        cases += [(status, 1, valid) for status in (500, None)]
        cases += [(200, entity_id, valid) for entity_id in (None, 2, 8)]
        for status, entity_id, body in cases:
            yield {
                "feed": feed,
                "series_id": entity_id,
                "city_id": entity_id,
                "fetched_at": START + timedelta(hours=rng.choice([25, 49])),
                "http_status": status,
                "body": body,
            }


def _uploads() -> Iterator[dict]:
    demand_csvs = [
        'datetime,ND\n2024-10-26T00:30Z,12\n\n2024-10-26T00:30Z,12\nsoon,"1,204"\n2024-10-26',
        'ND,datetime\r\n"12",2024-10-26T00:30Z\r\n 7 ,2024-03-31 01:30\r\n',
        'Demand,demand,note\n1,2,"say ""hi"", twice"\n3,,\n,,\n',
        "date,time,note\n2024-10-26,late,x\n",
        "datetime,ND\n2024-10-26,1,too long\n",
        "datetime,value\n",
        "",
        None,
    ]
    weather_csvs = [
        "Temperature,temp,Humidity\n1,2,3\n4,x\n",
        "WindSpeed,pressure_hpa\n1e1,NaN\n",
    ]
    for folder, id_column, texts in (
        ("energy_sample", "series_id", demand_csvs),
        ("weather_archive", "city_id", weather_csvs),
        ("elsewhere", "series_id", demand_csvs[:1]),
    ):
        for entity_id, suffix in ((1, "csv"), (50, "csv"), (None, "csv"), (51, "CSV")):
            for text in texts:
                file = {"file_name": f"f.{suffix}", "file_text": text}
                yield {"folder": folder, id_column: entity_id, **file}


def _telemetry(rng: random.Random) -> Iterator[dict]:
    regular_times = [
        (START + step * timedelta(minutes=10)).isoformat() for step in range(200)
    ]
    for event_time in regular_times + TIMES * 2:
        yield {
            "source_name": rng.choice(["a", "a", "a", "A", "a ", "unknown", None]),
            "event_time": event_time,
            "test_data": rng.choice(TEXTS),
            "temperature": _maybe_missing(rng, rng.uniform(-5, 25)),
            "demand": _maybe_missing(rng, rng.uniform(0, 900)),
            "arrived_at": START + timedelta(hours=rng.randrange(40)),
        }


def _predictions(rng: random.Random) -> Iterator[dict]:
    def sample_pair() -> tuple:
        return _maybe_missing(rng, rng.uniform(0, 900)), _maybe_missing(
            rng, rng.uniform(0, 900)
        )

    groups = [
        (1, "random_forest", 130, sample_pair),
        (1, None, 10, sample_pair),
        (1, "unknown", 5, sample_pair),
        (2, "another", 3, lambda: (0.1, 0.1)),
        (2, "linear_regression", 3, lambda: (0.1, 0.1)),
        (2, "gradient_boost", 1, lambda: (0.1, 0.1)),
        (3, "flat", 4, lambda: (0.1, 0.3)),
        (4, "blind", 2, lambda: (None, None)),
    ]
    for series_id, model_name, count, make_pair in groups:
        for _ in range(count):
            has_timestamp = series_id != 4 and rng.random() < 0.95
            yield {
                "series_id": series_id,
                "model_name": model_name,
                "ts": START + rng.randrange(90) * HALF_HOUR if has_timestamp else None,
                **dict(zip(("actual_demand", "predicted_demand"), make_pair())),
                "temperature": _maybe_missing(rng, 8.0),
                "predicted_at": START,
            }


def _scenarios(rng: random.Random) -> Iterator[dict]:
    for _ in range(20):
        features = {
            "hour_of_day": rng.choice([0, 7, 9, 17, 20, 24, None]),
            "day_of_week": rng.choice([0, 6, None]),
            "month_of_year": rng.choice([1, 6, 9, None]),
            "is_weekend": rng.choice([0, 1, None]),
            "is_holiday": rng.choice([0, 1]),
            "temperature": rng.choice([2.0, 20.0, 32.0, math.nan]),
            "humidity": _maybe_missing(rng, 60.0),
            "wind_speed": 5.0,
        }
        yield from ({**features, "scenario": label} for label in ("a case", None))


def _objects() -> Iterator[dict]:
    base_time = datetime(2024, 12, 25)
    hour_offsets = {
        "raw/east/demand/year=2024/a.parquet": 0,
        "raw/east/weather/é.parquet": 1,
        "raw/east/weather/Z.parquet": 900,
        "raw/east/loose.csv": 1,
        "raw///": -1,
        "raw": 1,
        "RAW/east/demand/a": 1,
        "models/east/models/best_model_2": 5,
        "models/east/models/best_model_1": 5,
        "models/east/models/best_model_9": 4,
        "models/east/models/bestXmodel_3": 6,
        "models//models/best_model_1": 6,
        "predictions/east/p.json": 2,
    }
    for index, (path, hours) in enumerate(hour_offsets.items()):
        modified_at = base_time + timedelta(hours=hours)
        yield {"object_path": path, "size_bytes": index**10, "modified_at": modified_at}
