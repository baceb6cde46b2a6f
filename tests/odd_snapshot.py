"""Generate a small synthetic snapshot in which nearly every row exercises a boundary condition.

Low-cardinality keys and a few fixed time steps produce many ties, duplicates and gaps exactly at each threshold.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from daybook.schemas import APP_TABLE, SOURCE_FIELDS, WEB_TABLE
from daybook.sources.snapshot import TABLE_SCHEMAS

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
_TICK = timedelta(microseconds=1)
_PAUSES = [
    timedelta(seconds=s) for s in (0, 0, 0, 1, 1, 1, 60, 60, 1800, 1800, 3600, 86_400)
]
# The first start time is just before a daylight-saving gap in the test session's time zone.
_START_TIMES = [
    datetime(2021, 3, 14, 1, 30),
    *(datetime(2021, 4, day) for day in (4, 13, 24, 27, 29, 30)),
]
_EVENT_TYPES = [
    "quote_start",
    "quote_view",
    "checkout_start",
    "purchase",
    "page_view",
    "page_view",
    "PURCHASE",
    None,
]
# The last two sort differently by UTF-8 bytes than by UTF-16 code units.
_EDGE_CASE_STRINGS = [None, "", "a", "A", "b ", "～", "\U0001f600"]
_BOUNDARY_LENGTH_TEXTS = ["é" * 128, "é" * 129]


def write_snapshot(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every snapshot table as Parquet. Tables missing from `tables` are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[data_type] for column, data_type in columns.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    stored_events = generate_edge_case_events(rng)
    processed_events = [
        _make_processed_event(rng, row)
        for row in stored_events * 2
        if row["created_at"] and rng.random() < 0.6
    ]
    sources = {
        source: [_make_record(rng, source, n) for n in range(400)]
        for source in (APP_TABLE, WEB_TABLE)
    }
    return {
        **sources,
        "raw_responses": [
            _make_response(rng, source, rows, n)
            for source, rows in sources.items()
            for n in range(60)
        ],
        "processed_events": [
            row
            for row in processed_events
            if "2021-04-20" <= str(row["dt"]) <= "2021-04-29"
        ],
        "event_inc": [
            row for row in processed_events if str(row["dt"]) >= "2021-04-30"
        ],
        "event_target": stored_events,
        "quarantined_records": [
            _make_quarantine_record(rng, stored_events, n)
            | {"quarantine_id": 2**60 + n}
            for n in range(150)
        ],
        "record_corrections": [
            _make_quarantine_record(rng, stored_events, n)
            | {"correction_id": 2**60 - n}
            for n in range(200)
        ],
    }


def generate_edge_case_events(rng: random.Random, num_visits: int = 90) -> list[dict]:
    choice, rows = rng.choice, []
    for _ in range(num_visits):
        user, device, session = (
            choice([*_EDGE_CASE_STRINGS, "hot", "hot", "hot"]),
            choice(_EDGE_CASE_STRINGS),
            choice([None, 2**62, *range(25)]),
        )
        event_time = choice(_START_TIMES)
        for _ in range(rng.randint(1, 12)):
            event_time += choice(_PAUSES) + choice([0, 0, 0, 0, 1, -1]) * _TICK
            row = {
                "id": f"{choice(_EDGE_CASE_STRINGS[2:])}{rng.randrange(150)}",
                "created_at": event_time if rng.random() < 0.95 else None,
                "device_id": device and f"{device}{choice([user, user, ''])}",
                "ip_address": choice(_EDGE_CASE_STRINGS),
                "user_id": user if rng.random() < 0.8 else None,
                "event_type": choice(_EVENT_TYPES),
                "platform": choice(_EDGE_CASE_STRINGS),
                "event_source": choice(["APP", "WEB"] * 5 + ["web"]),
                "ep_questiontype": choice([None] * 4 + _EDGE_CASE_STRINGS),
                "ep_session_id": session,
                "ep_screen": choice([None, "home", "home", ""]),
                "ep_from_background": choice([None] * 20 + [True, False]),
                "user_email": choice(
                    [None] * 200
                    + ["", " ", "Ä@X.example", "b@x.example"] * 20
                    + [" A@Staff.Example "]
                ),
                "meta_page_path": choice(
                    [None, None, "/", "/", "/a", "/b", "purchase"]
                ),
                "meta_page_search": choice(
                    [
                        None,
                        "",
                        "?utm_source=ÄB",
                        "utm_source=c&x=1",
                        "?x_utm_source=d",
                        "?utm_source=&utm_source=e",
                        "??utm_source=f",
                        "?a=1&utm_source=g=h",
                    ]
                ),
            }
            rows += [
                {**row, "insert_dtime": datetime(2021, 5, choice([5, 6]))}
                for _ in range(choice([1, 1, 1, 2, 3]))
            ]
    for device, gap in (
        ("just under a minute", timedelta(seconds=2)),
        ("slower", timedelta(seconds=2.07)),
    ):
        burst = [
            {
                "id": f"burst{n}",
                "device_id": device,
                "created_at": _START_TIMES[1] + n * gap,
            }
            for n in range(32)
        ]
        rows += [{**rows[0], **overrides} for overrides in burst]
    rng.shuffle(rows)
    return rows


def _make_processed_event(rng: random.Random, row: dict) -> dict:
    overrides = [
        {"id": None},
        {"id": f"new{rng.randrange(9)}"},
        {"created_at": None},
        {"platform": ""},
    ]
    overrides += [
        {"created_at": row["created_at"] - _TICK},
        *({"ep_label": text} for text in _BOUNDARY_LENGTH_TEXTS),
    ]
    extra_columns = {
        name: rng.choice(_EDGE_CASE_STRINGS + _BOUNDARY_LENGTH_TEXTS)
        for name in ("meta_page_referrer", "meta_browser_language")
    }
    return {
        **row,
        **extra_columns,
        "dt": row["created_at"].date(),
        **rng.choice([{}] * 12 + overrides),
    }


def _make_record(rng: random.Random, source: str, index: int) -> dict:
    choice = rng.choice
    event_time = datetime(2021, 5, choice([1, 2, 3])) + choice(
        [timedelta(0), _TICK, -_TICK, timedelta(hours=2)]
    )
    iso_timestamps = [
        event_time.isoformat() + utc_offset
        for utc_offset in ("", "Z", "Z", "+02:00", "-00:30")
    ]
    json_values = [
        None,
        "",
        "text",
        "text",
        '{"a": 1}',
        "7",
        7,
        0.5,
        True,
        [1, "é"],
        {"a": 1},
        {},
        *_BOUNDARY_LENGTH_TEXTS,
    ]
    if source == APP_TABLE:
        values_by_key = {
            "session_id": [None, 2**63 - 1, -(2**63), "12", "-3"] * 3
            + [2**63, 1.5, "1.0", " 1", True, []],
            "from_background": [None, True, False] * 4 + ["true", 0],
            **dict.fromkeys(
                ["questionType", "QUESTIONTYPE", "screen", "label"], json_values
            ),
        }
    else:
        values_by_key = {
            **dict.fromkeys(
                ["page", "Page"],
                [
                    {key: value}
                    for key in ("url", "URL", "title")
                    for value in json_values
                ],
            ),
            "browser": [
                {"user_agent": "one"},
                {"user": {"agent": "two"}},
                {"user.agent": "three"},
                "text",
            ],
            **dict.fromkeys(
                [
                    "page.url",
                    "page_url",
                    "PAGE_URL",
                    "page.title",
                    "browser_user.agent",
                ],
                json_values,
            ),
        }
    payload = json.dumps(
        {
            key: choice(values)
            for key, values in values_by_key.items()
            if rng.random() < 0.4
        }
    )
    return {
        **{field: choice(_EDGE_CASE_STRINGS) for field in SOURCE_FIELDS[source]},
        "record_id": f"r{index}",
        "stored_at": event_time
        + choice(
            [
                -_TICK,
                timedelta(hours=24),
                timedelta(hours=24, minutes=15),
                timedelta(hours=49),
            ]
        ),
        "id": f"e{rng.randrange(300)}" if rng.random() < 0.95 else None,
        "created_at": choice(
            iso_timestamps * 6
            + [None, "", "2021-05-02", "2021-02-30T00:00:00Z", str(event_time)]
        ),
        SOURCE_FIELDS[source][-1]: choice(
            [payload] * 30 + [None, "", "[]", "null", payload[:-1], payload + "]"]
        ),
    }


def _make_quarantine_record(
    rng: random.Random, stored_events: list[dict], index: int
) -> dict:
    """Build a quarantined record or correction, which may include fields absent from its source schema."""
    source = rng.choice([APP_TABLE, WEB_TABLE])
    row = _make_record(rng, source, index)
    return {
        **row,
        "id": rng.choice(
            [row["id"], row["id"], "twice", rng.choice(stored_events)["id"]]
        ),
        "user_email": rng.choice([None] * 40 + _BOUNDARY_LENGTH_TEXTS),
        "payload": row[SOURCE_FIELDS[source][-1]],
        "source_table": source,
        "quarantine_id": 2**60 + rng.randrange(170),
        **dict.fromkeys(
            ("quarantined_at", "corrected_at"), datetime(2021, 5, rng.choice([4, 5]))
        ),
    }


def _make_response(
    rng: random.Random, source: str, rows: list[dict], index: int
) -> dict:
    choice = rng.choice
    api_records = [
        {
            "id": row["record_id"],
            "fields": {name.upper(): row[name] for name in SOURCE_FIELDS[source]},
        }
        for row in rng.sample(rows, choice([0, 1, 2, 9]))
    ]
    edge_case_fields = {
        "GEO": {"zone": 1, "Tags": ["x", {}]},
        "geo.zone": 2,
        "DT": "x",
        "odd` name": "",
    }
    api_records += choice(
        [[], [], [{"fields": edge_case_fields}], [{"id": None, "fields": {}}]]
    )
    body = json.dumps(
        {
            "records": api_records,
            "offset": choice([None, "t1", f"t{index}"]),
            "error": None,
        }
    )
    invalid_bodies = [
        "",
        "[]",
        body[:-1],
        body + "{}",
        '{"records": {}}',
        '{"error": "GONE"}',
        '{"error": {"type": 5}}',
    ]
    invalid_bodies += [
        '{"error": {"type": "BUSY"}, "records": [{"fields": {"ID": "x"}}]}',
        '{"Records": []}',
    ]
    return {
        "file_name": f"{source}-{index}.json",
        "dt": datetime(2021, 5, choice([1, 2, 3])).date(),
        "source_table": source,
        "landed_at": datetime(2021, 5, choice([4, 5])),
        "request_offset": choice([None, "t1", "t2"]),
        "body": choice([body] * 20 + invalid_bodies),
    }
