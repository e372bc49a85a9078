"""Small test tables covering many edge cases. All data, including malformed text, is synthetic."""

import json
import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force.parsing import SECOND, format_iso
from tests.brute_force.timers import (
    DAY,
    END_OF_TRAINING,
    HOUR,
    IDLE,
    RESTART,
    STOP,
    TOLERANCE,
)

LONG = pa.int64()
TEXT = pa.string()
DOUBLE = pa.float64()
INSTANT = pa.timestamp("us", "UTC")
TEXT_ATTRIBUTE = pa.struct({"s": TEXT})
ITEM_TYPE = pa.struct(
    {
        "id": TEXT_ATTRIBUTE,
        "first_event_timestamp": TEXT_ATTRIBUTE,
        "last_event_timestamp": TEXT_ATTRIBUTE,
        "event_count": pa.struct({"n": TEXT}),
        "final_payload": TEXT_ATTRIBUTE,
        "conflation_timestamp": TEXT_ATTRIBUTE,
    }
)
TABLE_COLUMNS = {
    "object_events": dict(
        seq=LONG, id=TEXT, event_ts=INSTANT, arrived_at=INSTANT, payload=TEXT
    ),
    "feed_messages": dict(msg_no=LONG, received_at=INSTANT, body=TEXT),
    "input_files": dict(
        file_id=LONG, file_path=TEXT, landed_at=INSTANT, file_text=TEXT
    ),
    "put_item_log": dict(
        entry_no=LONG,
        operation=TEXT,
        table_name=TEXT,
        item=ITEM_TYPE,
        written_local=TEXT,
    ),
    "stored_items": dict.fromkeys(
        (
            "id",
            "last_event_timestamp",
            "total_events",
            "conflation_timestamp",
            "payload",
        ),
        TEXT,
    ),
    "pending_state": dict(
        state_no=LONG,
        id=TEXT,
        node_name=TEXT,
        saved_at=INSTANT,
        first_event_timestamp=INSTANT,
        last_event_timestamp=INSTANT,
        event_count=LONG,
        payload=TEXT,
        timer_due=INSTANT,
    ),
    "run_configs": dict(
        config_name=TEXT,
        input_file=TEXT,
        conflation_interval=DOUBLE,
        max_events_per_id=LONG,
        clock_skew_tolerance=DOUBLE,
        sink_type=TEXT,
        sink_target=TEXT,
    ),
    "setting_changes": dict(
        revision=LONG,
        changed_at=INSTANT,
        conflation_interval=DOUBLE,
        max_events_per_id=LONG,
    ),
    "events": dict(event_id=LONG, ts=pa.timestamp("us"), user_id=LONG, props=TEXT),
}

IDS = [
    "a",
    "A",
    " a",
    "",
    "42",
    "f\u00fc",
    "fu\u0308",
    'q/"x", \n\\',
    "\U0001f642",
    "b",
    "c",
    "d",
]
ARRIVAL_GAPS = [
    0,
    0,
    1,
    1000,
    SECOND,
    7 * SECOND,
    IDLE - 1,
    IDLE,
    IDLE,
    IDLE + 1,
    TOLERANCE,
]
CLOCK_OFFSETS = [0] * 8 + [
    -SECOND,
    -IDLE,
    TOLERANCE,
    -TOLERANCE,
    TOLERANCE + 1,
    -TOLERANCE - 1,
    -2 * DAY,
]
BOUNDARY_TIMES = [
    RESTART,
    RESTART + DAY,
    STOP,
    STOP,
    END_OF_TRAINING,
    END_OF_TRAINING + DAY + 7 * HOUR,
]
PAYLOADS = [
    None,
    "",
    "{}",
    '{"action": "open", "n": 1}',
    '{"action": "open", "n": "1", "a.b": null}',
    '{"action": "close", "n": [1], "": true}',
    '{"action": 5, "\\u0061ction": "cl\\u006fse", "deep": {"action": "x"}}',
    '{"Action": "open", "action": null}',
    '{"action": "open"} trailing',
    '{"action": "op',
    '[{"action": "open"}]',
    '{"note": "' + "\u00e9" * 2042 + '"}',
    '{"note": "' + "\u00e9" * 2043 + '"}',
]
INVALID_COUNTS = ["0", "-1", "1.0", "\u0663", "1234567890", None]
RAW_IDS = [
    "a",
    "a",
    " a",
    "\t\x1fa\u3000",
    "A",
    42,
    "42",
    2**53 + 1,
    10**25,
    1.5,
    7.0,
    True,
    [0],
]
EMPTY_IDS = ["", " \u00a0", None, False, 0, 0.0, [], {}]
EDGE_CASE_TIMESTAMPS = [
    *("2025-03-07", "20250307", "2025-03-07 12:00", "20250307T115959.123456789-0330"),
    *(
        "2025-03-09T02:30:00",
        "2025-03-07T12:00:00+23:59",
        "1969-12-31T23:59:59.5Z",
        "0001-01-01",
    ),
    *(
        "2025-02-30",
        "2025-03-07T25:00",
        "2025-03-07T12:00:60",
        "2025-03",
        " 2025-03-07",
        "now",
        "",
    ),
    *(
        "1741348800",
        "2025-03-07T12:00:00 UTC",
        "2025-03-07Z",
        "0000-01-01",
        "2025-03-07\n",
    ),
    *("2025-W10-5T12", "2025W10", "2025-W53", "2025-03-07T17+05", "2025-066"),
    *(
        1741348800,
        1741348800.25,
        1741348800000,
        -1.5,
        1e300,
        True,
        False,
        None,
        [],
        {"at": 1},
    ),
]
EDGE_CASE_BODIES = [
    *(None, "", " ", "null", "7", "[]", '"text"', "not json", "{}", "{'id': 'a'}"),
    '{"id": "a", "timestamp": 1, "payload": {}}{}',
    '{"id": "a", "timestamp": 1, "payload": {}}]',
    '{"id": "a", "timestamp": 1, "payload": {}},1',
    '{"id": "a", "timestamp": 1, "payload": {},}',
    '{"id": "a", "timestamp": NaN, "payload": {}}',
    '{"id": "a", "timestamp": 01, "payload": {}}',
    '{"id": "a\tb", "timestamp": 1, "payload": {}}',
    '{"ID": "a", "timestamp": 1, "payload": {}}',
    '{"id": 9, "payload": {"timestamp": 1}}',
    '{"id": "a", "timestamp": 1}',
    ' {"id": "", "\\u0069d": "\\u0061", "timestamp": 1.7413488E9, "payload": 1, "payload": {}}\n',
]


def write_tables(output_dir, rows_by_table):
    """Write every table to ``output_dir`` as Parquet. Tables not in ``rows_by_table`` are empty."""
    for name, columns in TABLE_COLUMNS.items():
        rows = [dict(zip(columns, row)) for row in rows_by_table.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            f"{output_dir}/{name}.parquet",
        )


def generate_edge_case_rows(seed, flood=0):
    """Generate rows for every table, with a burst of ``flood`` hot-key events around ``STOP``."""
    rng = random.Random(seed)
    events = list(_events(rng, flood))
    rng.shuffle(events)
    return {
        "object_events": events,
        "feed_messages": list(_generate_messages(rng, flood)),
        "input_files": list(_generate_files(rng, flood)),
        "put_item_log": list(_generate_envelopes(rng)),
        "stored_items": [
            (
                key,
                _generate_timestamp_text(rng, RESTART),
                rng.choice(["3", None]),
                format_iso(RESTART),
                PAYLOADS[i],
            )
            for i, key in enumerate([*IDS[:8], "silent"])
        ],
        "pending_state": list(_generate_saved_groups(rng)),
        "run_configs": [
            ("all", "inbox", 30.0, 10_000, 300.0, "dynamodb", "items"),
            ("../north", "inbox/north", 2.5, 3, 0.5, "file", "../.."),
            ("_blank", None, float("nan"), -1, float("inf"), "FILE", None),
            ("gone", "archive", 0.0, 1, None, "dynamodb_simulation", ""),
        ],
        "setting_changes": [
            (3, RESTART + DAY, 7.0, None),
            (1, STOP, 600.0, 1),
            (2, STOP, 0.0000014, 2),
            (4, STOP + 7 * SECOND, float("nan"), 3),
        ],
        "events": [
            (
                seq % 5,
                ts and rng.choice([ts, STOP + 6 * HOUR, STOP]),
                rng.choice([0, 1, None]),
                payload,
            )
            for seq, _, ts, _, payload in events[:200]
        ],
    }


def _generate_arrival_times(rng):
    """Yield arrival times starting at or just before a job cutoff or day boundary."""
    arrived_at = rng.choice(BOUNDARY_TIMES) - rng.choice(
        [0, IDLE, IDLE + 1, 2 * IDLE, TOLERANCE]
    )
    for _ in range(rng.randint(1, 9)):
        yield arrived_at
        arrived_at += rng.choice(ARRIVAL_GAPS)


def _events(rng, flood):
    arrival_sequences = [
        (key, list(_generate_arrival_times(rng)))
        for key in [*IDS, None]
        for _ in range(5)
    ]
    arrival_sequences.append(
        ("restless", range(STOP - 8 * IDLE, STOP + 2 * HOUR, IDLE))
    )
    arrival_sequences.append(
        ("hot", [STOP + (i - flood // 2) // 3 * 1000 for i in range(flood)])
    )
    seq_numbers = iter(rng.sample(range(10**6), 1000 + flood))
    for key, arrivals in arrival_sequences:
        for ts in arrivals:
            event_ts = (
                ts
                if key == "hot"
                else rng.choice([ts + rng.choice(CLOCK_OFFSETS)] * 20 + [None, -5])
            )
            payload = rng.choice(PAYLOADS[:6] if key == "hot" else PAYLOADS)
            row = (next(seq_numbers), key, event_ts, ts, payload)
            yield from [row] * rng.choice([1] * 8 + [2, 5])


def _generate_event_document(rng, arrived_at):
    ts = arrived_at + rng.choice(CLOCK_OFFSETS)
    payload = {"n": rng.choice([1, 1.25, "\u00e9\n", None, [{}]])}
    event = {
        "id": rng.choice(RAW_IDS * 6 + EMPTY_IDS),
        "timestamp": rng.choice(
            [
                format_iso(ts),
                format_iso(ts),
                ts / SECOND,
                rng.choice(EDGE_CASE_TIMESTAMPS),
            ]
        ),
        "payload": rng.choice([payload] * 20 + [json.dumps(payload), "{} x", [], None]),
    }
    return json.dumps(event) if rng.random() < 0.08 else event


def _generate_hot_key_documents(count):
    return [
        {"id": "hot", "timestamp": i // 7, "payload": {"n": i}} for i in range(count)
    ]


def _generate_messages(rng, flood):
    messages = [(STOP, body) for body in EDGE_CASE_BODIES]
    for timestamp in EDGE_CASE_TIMESTAMPS:
        messages.append(
            (STOP, json.dumps({"id": "t", "timestamp": timestamp, "payload": {}}))
        )
    for received_at in (ts for _ in range(40) for ts in _generate_arrival_times(rng)):
        body = json.dumps(
            _generate_event_document(rng, received_at), ensure_ascii=rng.random() < 0.5
        )
        for _ in range(rng.choice([1, 1, 1, 2, 4])):
            messages.append((received_at, body))
            received_at += rng.choice([0, IDLE, TOLERANCE, TOLERANCE + 1])
    messages += [
        (STOP + i, json.dumps(event))
        for i, event in enumerate(_generate_hot_key_documents(flood))
    ]
    rng.shuffle(messages)
    return ((msg_no, *message) for msg_no, message in enumerate(messages))


def _generate_files(rng, flood):
    file_texts = [
        None,
        "",
        " ",
        "[]",
        "[]",
        "{}",
        "null",
        "[1],[2]",
        "[1]]",
        "{}\n{}\n",
        '[{"id": "a"',
    ]
    file_texts += [
        '[null, 1, [], "{}"]',
        "[NaN]",
        json.dumps(_generate_hot_key_documents(flood)),
    ]
    for _ in range(14):
        documents = [
            _generate_event_document(rng, ts)
            for _ in range(3)
            for ts in _generate_arrival_times(rng)
        ]
        file_texts += [
            json.dumps(documents, indent=rng.choice([None, 1]))
        ] * rng.choice([1, 1, 3])
    rng.shuffle(file_texts)
    for file_id, file_text in enumerate(file_texts):
        folder = rng.choice(["inbox/north", "inbox/northeast", "inbox"])
        path = rng.choice([f"{folder}/{file_id}.json"] * 4 + ["input.json"])
        yield file_id, path, STOP + rng.choice([0, SECOND, DAY]), file_text


def _generate_timestamp_text(rng, ts):
    non_utc_text = format_iso(ts + 11 * HOUR // 2).replace("+00:00", "+05:30")
    malformed_texts = [
        None,
        format_iso(ts)[:-6],
        format_iso(ts)[:-6] + "Z",
        "2025-02-30T00:00:00+00:00",
    ]
    return rng.choice([format_iso(ts)] * 50 + [non_utc_text] * 20 + malformed_texts)


def _generate_envelopes(rng):
    entry_numbers = iter(rng.sample(range(10**4), 1000))
    for first_ts in (ts for _ in range(30) for ts in _generate_arrival_times(rng)):
        key = rng.choice(IDS[3:] * 3 + [None])
        count = rng.choice(["1", "2", "007"] * 10 + INVALID_COUNTS)
        last_ts = first_ts + rng.choice([0, IDLE, -IDLE, HOUR])
        payload = rng.choice(PAYLOADS[:8])
        for _ in range(rng.choice([1, 1, 2, 3])):
            emitted_at = first_ts + rng.choice([IDLE, IDLE, DAY])
            values = (
                key,
                _generate_timestamp_text(rng, first_ts),
                _generate_timestamp_text(rng, last_ts),
                count,
                payload,
                format_iso(emitted_at),
            )
            item = {
                field.name: {field.type[0].name: value}
                for field, value in zip(ITEM_TYPE, values)
            }
            written_at = (
                emitted_at
                + rng.choice([0, -5 * HOUR, 23 * HOUR // 4])
                + rng.choice(ARRIVAL_GAPS)
            )
            written_local = rng.choice(
                [format_iso(written_at)[:-6]] * 9 + [format_iso(written_at), None]
            )
            malformed_items = [None, item | {"event_count": None}]
            yield next(entry_numbers), "put_item", "t", rng.choice(
                [item] * 40 + malformed_items
            ), written_local


def _generate_saved_groups(rng):
    for state_no in range(30):
        timer_due = rng.choice([None, RESTART - DAY, RESTART, RESTART + IDLE, STOP])
        saved_at = RESTART - rng.choice([1, 2]) * SECOND
        group = (
            RESTART - HOUR,
            RESTART - state_no,
            state_no + 1,
            rng.choice(PAYLOADS),
            timer_due,
        )
        yield state_no, rng.choice([*IDS, "silent"]), "node", saved_at, *group
