"""Builders for small test datasets. All IDs, timestamps and log lines are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_LONG = pa.int64()
_INSTANT = pa.timestamp("us", "UTC")
_RAW_LOG_SCHEMA = {"station_id": _TEXT, "ts": _TEXT, "kind": _TEXT, "person_id": _TEXT}

SCHEMAS = {
    "presence_log": _RAW_LOG_SCHEMA,
    "infected_list": {"person_id": _TEXT},
    "log_lines": {"file_name": _TEXT, "line_no": _LONG, "line": _TEXT},
    "presence_feed": {
        "record_id": _LONG,
        "batch_no": pa.int32(),
        "sent_at": _INSTANT,
        **_RAW_LOG_SCHEMA,
    },
    "case_reports": {
        "report_id": _LONG,
        "person_id": _TEXT,
        "status": _TEXT,
        "onset_date": pa.date32(),
        "reported_at": _INSTANT,
    },
    "test_results": {
        "test_id": _LONG,
        "person_id": _TEXT,
        "sampled_at": _INSTANT,
        "outcome": _TEXT,
    },
    "stations": {
        "station_id": _TEXT,
        "district": _TEXT,
        "site_type": _TEXT,
        "x_m": _LONG,
        "y_m": _LONG,
    },
}

MONDAY = datetime(2022, 3, 7, tzinfo=timezone.utc)
MONDAY_TS = int(MONDAY.timestamp())

_EDGE_CASE_IDS = [None, "", "007", "7 ", " 7", "７", "😀", 'a,"b"', "c\\d", "#1"]
_EXTREME_TIMESTAMPS = [
    -(2**63),
    -(2**63) + 30,
    -90_000,
    -1,
    0,
    MONDAY_TS * 1000,
    2**63 - 31,
    2**63 - 1,
]
_INVALID_TIMESTAMPS = [None, "", "n/a", "1e9", "2022-03-07", "9" * 30]
_EDGE_CASE_KINDS = [None, "", "0", "3", "in", "01", "2.0", " 1"]

_SUBURB_STATIONS = [
    ("estate", "east", "residential", 9_000, -70),
    ("shop", "east", "market", 9_301, 15),
]


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write the given rows as Parquet tables. Omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        arrow_table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_edge_case_dataset(seed: int) -> dict[str, list[tuple]]:
    """Generate a small, dense dataset with key skew, a gathering, a suburb and many dirty records."""
    rng = random.Random(seed)
    person_ids = [f"p{n}" for n in range(45)] + _EDGE_CASE_IDS
    station_ids = [f"s{n}" for n in range(14)] + _EDGE_CASE_IDS
    rows = _events(rng, person_ids, station_ids)
    rng.shuffle(rows)
    log_rows = rows[:-360]
    feed_rows = rows[-400:-80]
    text_rows = rows[-100:]
    reports = [_make_case_report(rng, n, person_ids) for n in range(70)]
    for n, attendee_id in enumerate(person_ids[3:10]):
        onset_date = date(2022, 3, 11 + n)
        reports.append(
            (100 + n, attendee_id, "confirmed", onset_date, MONDAY + timedelta(days=19))
        )
    return {
        "presence_log": log_rows + _make_suburb_events(),
        "infected_list": [
            (person_id,)
            for person_id in [*person_ids[:6], "p0", "7 ", "😀", None, "absent"]
        ],
        "log_lines": _make_log_lines(text_rows),
        "presence_feed": _with_duplicates(
            rng,
            [
                (n, 1 + 3 * n // len(feed_rows), _random_datetime(rng), *row)
                for n, row in enumerate(feed_rows)
            ],
        ),
        "case_reports": _with_duplicates(rng, reports),
        "test_results": _with_duplicates(
            rng, [_make_test_result(rng, n, person_ids) for n in range(120)]
        ),
        "stations": [
            _make_station(rng, station_id)
            for station_id in station_ids[:-3]
            if station_id is not None
        ]
        + _SUBURB_STATIONS,
    }


def _events(rng: random.Random, person_ids: list, station_ids: list) -> list[tuple]:
    rows = []
    for _ in range(420):
        station_id = "s0" if rng.random() < 0.3 else rng.choice(station_ids)
        enter_ts = MONDAY_TS + rng.randrange(14) * 86_400 + rng.choice([21_000, 78_000])
        enter_ts += rng.randrange(12) * 300
        leave_ts = enter_ts + rng.choice(
            [0, 1, 60, 300, 300, 301, 600, 900, 3_600, 90_000]
        )
        visitor_ids = rng.choice(
            [["p0"], ["p1", "p20", "p2"], *[[rng.choice(person_ids)]] * 8]
        )
        for person_id in visitor_ids:
            delay = rng.choice([0, 0, 0, 1, 60, 61])
            for ts, kind in ((enter_ts + delay, "1"), (leave_ts + delay, "2")):
                kind = rng.choice(_EDGE_CASE_KINDS) if rng.random() < 0.04 else kind
                n_copies = rng.choices([0, 1, 2], [3, 94, 3])[0]
                rows += [
                    (station_id, _random_timestamp_text(rng, ts), kind, person_id)
                ] * n_copies
    gathering_start_ts = MONDAY_TS + 3 * 86_400 + 40_000
    for attendee_idx, person_id in enumerate(person_ids[3:15]):
        enter_ts = gathering_start_ts + 100 * attendee_idx
        rows += [
            ("s5", str(enter_ts), "1", person_id),
            ("s5", str(enter_ts + 100), "2", person_id),
        ]
    duplicate_event = ("s0", str(MONDAY_TS + 21_600), "0", "p0")
    return rows + [duplicate_event] * 42


def _make_suburb_events() -> list[tuple]:
    """Generate events for 16 residents on three days: a night at home and up to two other stays."""
    rows = []
    for day, resident_idx in product((0, 1, 7), range(16)):
        midnight_ts = MONDAY_TS + day * 86_400
        route = [("estate", 0), ("shop", 30_000), (f"s{resident_idx}", 40_000)]
        n_stays = 1 + (resident_idx + day) % 3 if resident_idx >= 2 * (day == 1) else 0
        for station_id, offset_sec in route[:n_stays]:
            ts_by_kind = {
                "1": midnight_ts + offset_sec,
                "2": midnight_ts + offset_sec + 500 + 100 * resident_idx,
            }
            rows += [
                (station_id, str(ts), kind, f"n{resident_idx}")
                for kind, ts in ts_by_kind.items()
            ]
    return rows


def _random_timestamp_text(rng: random.Random, ts: int) -> str | None:
    variants = [
        str(ts),
        f" +{ts}.9 ",
        rng.choice(_INVALID_TIMESTAMPS),
        str(rng.choice(_EXTREME_TIMESTAMPS)),
    ]
    return rng.choices(variants, [90, 6, 2, 2])[0]


def _random_datetime(rng: random.Random) -> datetime:
    seconds = rng.choice([21_600, 21_600.5, 79_200])
    return MONDAY + timedelta(days=rng.randrange(18), seconds=seconds)


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.sample(rows, len(rows) // 10)


def _make_log_lines(rows: list[tuple]) -> list[tuple]:
    csv_lines = [
        ",".join(field or "" for field in row) for row in rows if 'a,"b"' not in row
    ]
    edge_case_lines = [
        None,
        "",
        " \t",
        "a;b;c;d",
        "s1,5",
        "s1,5,1,p9,",
        '"s,1","5","1",""',
        ",,,",
    ]
    return [
        (f"day {n % 3}.txt", 1 + n // 3, line)
        for n, line in enumerate(csv_lines + edge_case_lines)
    ]


def _make_case_report(rng: random.Random, report_id: int, person_ids: list) -> tuple:
    status = rng.choice(
        ["confirmed"] * 5 + ["suspected", "withdrawn", "Confirmed", None]
    )
    onset_date = rng.choice([None, date(2022, 3, rng.randrange(6, 22))])
    return (
        report_id,
        rng.choice(person_ids[:18] + _EDGE_CASE_IDS[:4]),
        status,
        onset_date,
        _random_datetime(rng),
    )


def _make_test_result(rng: random.Random, test_id: int, person_ids: list) -> tuple:
    outcome = rng.choice(["positive", "negative", "negative", "unclear", None])
    return test_id, rng.choice(person_ids), _random_datetime(rng), outcome


def _make_station(rng: random.Random, station_id: str) -> tuple:
    x = rng.choice([None, -300, 0, 0, 500, 1_001, 2**63 - 1])
    y = rng.choice([-400, 0, 0, 1])
    return (
        station_id,
        rng.choice([None, "north", "south"]),
        rng.choice([None, "market"]),
        x,
        y,
    )
